"""Templates for common licence notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A licence notice template.

    A match must contain all ``key_phrases``, which are excerpts of ``text``, verbatim; the rest may
    vary slightly. A notice without key phrases must match verbatim in full.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short licence mentions. Every occurrence is reported.
MENTIONS = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

# Variants of the Creative Commons Attribution licence and the GNU licences.
_CC_TERMS = {
    "": "",
    "-sa": "ShareAlike",
    "-nd": "NoDerivatives",
    "-nc": "NonCommercial",
    "-nc-sa": "NonCommercial ShareAlike",
    "-nc-nd": "NonCommercial NoDerivatives",
}
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)

# Standard notices and grant clauses of public licences, labelled by SPDX identifier.
_NOTICE_TEMPLATES = (
    Notice("mit", "under the MIT License", ("MIT License",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    Notice(
        "apache-2.0", "under the Apache License, Version 2.0", ("Apache License", "2.0")
    ),
    Notice("apache-2.0", "Apache License 2.0"),
    Notice("apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    Notice(
        "bsd-2-clause", _BSD_TWO_CLAUSES, ("redistribution and use", "are permitted")
    ),
    Notice(
        "bsd-3-clause",
        f"{_BSD_TWO_CLAUSES} Neither the name of",
        ("redistribution and use", "are permitted", "neither the name"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice",
        ("with or without fee is hereby granted", "provided that"),
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    Notice("cc0-1.0", "CC0 1.0"),
    Notice("cc0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    *(Notice(f"cc-by{suffix}", f"CC BY{suffix}") for suffix in _CC_TERMS if suffix),
    *(
        Notice(f"cc-by{suffix}", f"creativecommons.org/licenses/by{suffix}")
        for suffix in _CC_TERMS
    ),
    *(
        Notice(f"cc-by{suffix}", f"Creative Commons Attribution {variant_name}")
        for suffix, variant_name in _CC_TERMS.items()
    ),
    *(
        Notice(label, text, (name, f"version {version}"))
        for label, name, version in _GNU_LICENSES
        for text in (
            f"under the {name}, version {version}",
            f"under the terms of the {name} as published by the Free Software Foundation, "
            f"either version {version} of the License",
        )
    ),
)
NOTICES = (
    *_NOTICE_TEMPLATES,
    *(
        Notice(label, f"SPDX-License-Identifier: {label}")
        for label in sorted({notice.label for notice in _NOTICE_TEMPLATES})
    ),
)
