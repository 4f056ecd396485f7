"""Load jobs: raw records to staging, and staging to the star schema."""
