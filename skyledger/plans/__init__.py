"""Weather jobs: DataFrame transformations and jobs that update a store."""
