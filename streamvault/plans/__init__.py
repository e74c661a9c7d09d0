"""Jobs: the shipped policy model, vault and gold loads, stage jobs and registered queries."""
