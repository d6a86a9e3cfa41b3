"""Business reports built on the loaded star schema."""
