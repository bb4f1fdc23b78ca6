"""DataFrame-to-DataFrame operators: normalisation, features, rules and reports."""
