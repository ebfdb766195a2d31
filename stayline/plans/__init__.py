"""The warehouse's jobs: cleaning, the star schema, metrics, access scope,
data-quality checks, audit records and the refresh that runs them all."""
