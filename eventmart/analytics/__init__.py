"""Reports and models built on the star schema."""
