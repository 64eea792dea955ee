"""DataFrame operators: validity rules, lookups, rule-driven mapping,
rendering, XSD validation and submission totals."""
