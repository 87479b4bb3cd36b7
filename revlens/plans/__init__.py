"""End-to-end jobs. Each takes (spark, data_dir) and returns a DataFrame;
jobs that must leave tables or models behind write them under the session's
shared checkpoint folder (see revlens.sources.storage)."""
