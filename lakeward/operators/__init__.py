"""DataFrame operators: rules, cleansing, governance scoring, audits and analytics."""
