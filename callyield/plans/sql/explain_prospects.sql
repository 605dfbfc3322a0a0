WITH $_scored_prospects
SELECT prospect_id, top_factors,
    printf('Customer likely to %s based on %s. Model confidence: %.1f%%.',
        if(p >= 0.5, 'subscribe', 'NOT subscribe'), array_to_string(top_factors[:2], ', '), 100 * p) AS explanation,
    if(p >= 0.5, 'RM should discuss term deposit options and highlight current rates.',
        'Low likelihood — focus call on understanding objections before pitching.') AS recommendation
FROM (SELECT prospect_id, p, $_top_factors FROM scored)
