"""Reports over the landed tables. Each function takes DataFrames and returns a DataFrame.

Unless stated otherwise, reports count *current alerts* (the latest landed record per serial number,
if its timestamp is valid), parse recipients with the token rule, and deduplicate regions per alert.
"""
