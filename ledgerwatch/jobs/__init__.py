"""Multi-step jobs: incremental profile upkeep and the nightly BI refresh."""
