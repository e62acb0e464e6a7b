"""Data quality audits of the raw feeds: what cleaning, joining and labelling would drop or distort."""
