"""Log processing jobs: parsing, export, line numbering, trial logs and data quality reports."""
