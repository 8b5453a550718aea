"""Jobs in the readmission workflow. They take DataFrames and publish to a ``TableStore``."""
