"""Jobs: staged feeds, stored report builds and refreshes, upserts, history runs, nightly build."""
