"""One job per function, each taking (spark, data_dir) and returning a DataFrame."""
