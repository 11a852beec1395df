"""Jobs: training and the model registry, the warehouse publish, refreshes, migrations."""
