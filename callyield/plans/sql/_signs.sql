-- Each prospect under each of the dashboard's rules.
signs AS (
    SELECT prospect_id, unnest(range(6)) AS rule,
        unnest([
            duration > 300, poutcome = 'success', housing = 'no' AND loan = 'no', contact = 'cellular', duration < 100,
            campaign > 10
        ]) AS applies,
        unnest([
            '✓ Long call duration (' || duration || 's)', '✓ Previous campaign successful', '✓ No existing loans',
            '✓ Cellular contact (higher response)', '⚠ Short call — low engagement',
            '✗ High contact count — fatigue risk'
        ]) AS message
    FROM prospects
),
rules (rule, sign, severity) AS (
    VALUES (0, 'long_call', 'success'), (1, 'previous_success', 'success'), (2, 'no_loans', 'success'),
        (3, 'cellular', 'info'), (4, 'short_call', 'warning'), (5, 'fatigue', 'error')
)
