"""DataFrame operators: transforms, keyed-table logic, joins and graph walks."""
