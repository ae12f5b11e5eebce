"""DOM node features for the tree model: node kind, text statistics, position and markup hints."""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

from skyledger.llm.batches import lengths_to_offsets
from skyledger.llm.dom import Hint, Kind, Tree, get_block_texts
from skyledger.llm.tree_model import Forest

BLOCK_SEPARATOR = "\n\n"
_SENTENCE_ENDS = tuple('.!?。"”')


class PageForest:
    """The DOM trees of multiple pages as one forest. Set ``blind`` to ignore all markup hints."""

    def __init__(self, trees: Sequence[Tree], blind: bool = False):
        sizes = [len(tree.parents) for tree in trees]
        self.trees = trees
        self.roots = lengths_to_offsets(sizes)[:-1]
        self._root = np.repeat(self.roots, sizes)
        parents, depths, self._kinds, hints = (
            np.fromiter(
                chain.from_iterable(getattr(tree, name) for tree in trees), np.int64
            )
            for name in ("parents", "depths", "kinds", "hints")
        )
        self.forest = Forest(np.where(parents < 0, -1, parents + self._root), depths)
        self._hints = np.zeros_like(hints) if blind else hints
        self._own = self._text_counts()
        subtree_totals = self.forest.summed_upward(self._own)
        self._chars, self._link_chars, self._runs, self._sentences = subtree_totals.T
        self._has_title = self._holds(self._kinds == Kind.TITLE)
        self._is_furniture = self._furniture()
        self.in_furniture = self.forest.inherited(self._is_furniture)
        non_link_chars = self._own[:, 0] - self._own[:, 1]
        self._prose = self.forest.summed_upward(non_link_chars * ~self.in_furniture)
        self._is_article = self._declared_article()
        self.in_article = self.forest.inherited(self._is_article)

    def texts(self, is_content: np.ndarray) -> Iterator[str]:
        """Yield each page's text, joining the blocks of its content nodes in document order."""
        content_mask = is_content.tolist()
        for tree, root in zip(self.trees, self.roots.tolist()):
            runs = [run for run in tree.runs if content_mask[root + run.node]]
            yield BLOCK_SEPARATOR.join(get_block_texts(runs).values())

    def labels(self, is_content_text: np.ndarray) -> np.ndarray:
        """Label content text nodes and their ancestors, up to the lowest common ancestor element."""
        counts = self.forest.summed_upward(is_content_text)
        has_all_content = (
            (counts > 0) & (counts == counts[self._root]) & (self._kinds != Kind.TEXT)
        )
        is_wrapper = np.zeros(len(counts) + 1, bool)
        is_wrapper[self.forest.parents[has_all_content]] = True
        return (counts > 0) & ~is_wrapper[:-1]

    def features(self) -> np.ndarray:
        """Build the feature matrix, with one row per node.

        Text and position features are repeated as interaction terms for pages whose markup does
        not declare an article.
        """
        parents = np.where(self.forest.parents < 0, self._root, self.forest.parents)
        page_prose = np.maximum(self._prose[self._root], 1)
        prose_ratio = self._prose / page_prose
        paragraph_chars = np.bincount(
            parents, self._prose * (self._kinds == Kind.PARAGRAPH), len(prose_ratio)
        )
        title_cumsum = np.cumsum((self._kinds == Kind.TITLE) & ~self.in_furniture)
        is_before_title = (title_cumsum == title_cumsum[self._root]) & ~self._has_title
        link_density = self._link_chars / np.maximum(self._chars, 1)
        is_link_list = (link_density > 0.7) & (self._runs > 1)
        base_features = [
            *(self._kinds == kind for kind in Kind),
            self._chars == 0,
            np.minimum(np.log1p(self._chars) / 6, 1),
            self._sentences / np.maximum(self._runs, 1),
            link_density,
            self.forest.inherited(is_link_list & ~self._has_title),
            prose_ratio,
            prose_ratio[parents],
            prose_ratio == 1,
            paragraph_chars / page_prose,
            paragraph_chars[parents] / page_prose,
            self._has_title,
            np.bincount(parents, self._kinds == Kind.TITLE, len(prose_ratio)) > 0,
            is_before_title & self._has_title[self._root],
        ]
        page_has_article = self._holds(self._is_article)[self._root]
        outside_boilerplate = ~self.in_furniture
        markup_features = [
            self._is_furniture,
            self.in_furniture,
            self._is_article,
            self.in_article & outside_boilerplate,
            page_has_article & ~self.in_article,
            ~page_has_article
            & outside_boilerplate
            & self._holds(self._is_furniture)[self._root],
        ]
        interactions = (
            column * (~page_has_article & outside_boilerplate)
            for column in base_features
        )
        return np.array(
            [
                *markup_features,
                *(column * outside_boilerplate for column in base_features),
                *interactions,
            ],
            float,
        ).T

    def _text_counts(self) -> np.ndarray:
        """Return (characters, link characters, run count of 1, sentence-end flag) per text node."""
        counts = np.zeros((len(self._root), 4))
        for tree, root in zip(self.trees, self.roots.tolist()):
            for run in tree.runs:
                text = "".join(run.parts).strip()
                link_chars = min(run.link_chars, len(text))
                counts[root + run.node] = (
                    len(text),
                    link_chars,
                    1,
                    text.endswith(_SENTENCE_ENDS),
                )
        return counts

    def _holds(self, flags: np.ndarray) -> np.ndarray:
        return self.forest.summed_upward(flags) > 0

    def _furniture(self) -> np.ndarray:
        """Flag elements marked as boilerplate (e.g. menus, ads), except article wrappers and headers."""
        hints = self._hints
        non_link_chars = self._chars - self._link_chars
        is_most_of_page = (2 * non_link_chars > non_link_chars[self._root]) & (
            self._runs > 3
        )
        has_article = self._has_title & (
            is_most_of_page | self._holds(hints == Hint.ARTICLE)
        )
        is_article_wrapper = has_article | self._holds(hints == Hint.MAIN)
        has_heading = self._has_title | self._holds(self._kinds == Kind.HEADING)
        is_article_header = has_heading & self.forest.inherited(hints >= Hint.CONTENT)
        return ((hints == Hint.FURNITURE) & ~is_article_wrapper) | (
            (hints == Hint.HEADER) & ~is_article_header
        )

    def _declared_article(self) -> np.ndarray:
        """Flag the best article candidate indicated by each page's markup, if there is one."""
        is_eligible = (self._hints >= Hint.MAIN) | (
            4 * self._prose > self._prose[self._root]
        )
        candidates = np.flatnonzero(
            (self._hints >= Hint.CONTENT) & is_eligible & ~self.in_furniture
        )
        is_substantial = self._has_title | (2 * self._prose > self._prose[self._root])
        sort_keys = (
            self._prose,
            self._has_title,
            self._hints,
            is_substantial,
            self._root,
        )
        ranked = candidates[np.lexsort([key[candidates] for key in sort_keys])]
        is_article = np.zeros(len(self._root), bool)
        is_article[ranked[np.diff(self._root[ranked], append=-1) != 0]] = True
        return is_article
