"""Row, join, aggregation and window operators over DataFrames."""
