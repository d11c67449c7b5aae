"""DataFrame operators: records, rules, keyed picks, stores, labels, metrics and audits."""
