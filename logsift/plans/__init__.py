"""Jobs: read a folder of tables, run one flow or report, return a DataFrame."""
