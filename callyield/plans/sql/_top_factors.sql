-- The scoring service's reasons in their wording and order, then what it says when none applies.
coalesce(
    nullif(list_filter([
        if(duration > 300, 'Long call duration (' || duration || 's) — strong engagement signal', NULL),
        if(poutcome = 'success', 'Previous campaign was successful', NULL),
        if(contact = 'cellular', 'Contacted via cellular — higher response rate', NULL),
        if(housing = 'no' AND loan = 'no', 'No existing loans — financially flexible', NULL),
        if(job IN ('retired', 'management', 'admin.'),
            'Job category ''' || job || ''' shows above-average subscription rate', NULL),
        if(isfinite(emp_var_rate) AND emp_var_rate < -1.5,
            'Favourable macroeconomic environment (low emp.var.rate)', NULL),
        if(pdays < 30, 'Recently contacted ' || pdays || ' days ago — warm lead', NULL)
    ], lambda reason: reason IS NOT NULL)[:3], []),
    if(p > 0.5, ['Moderate probability based on combined customer profile'],
        ['Short call duration limits engagement signal', 'No prior successful contact on record'])
) AS top_factors
