"""DataFrame transformations: validation, derived fields, joins and ordered scans."""
