"""Jobs that build and maintain the raw, staging and mart layers of a warehouse.

Every ``run_*`` job takes the warehouse root as ``target``. If it is omitted, the job builds a new
warehouse in the shared scratch directory.
"""
