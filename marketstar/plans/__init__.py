"""Multi-step plans: build, check and publish the star schema; refreshes; reports."""
