WITH $_calls
SELECT 'age' AS feature, 'young' AS band, $_rate FROM calls WHERE age BETWEEN 0 AND 24
UNION ALL SELECT 'age', 'middle', $_rate FROM calls WHERE age BETWEEN 35 AND 54
UNION ALL SELECT 'age', 'elderly', $_rate FROM calls WHERE age BETWEEN 65 AND 99
UNION ALL SELECT 'euribor3m', 'low', $_rate FROM calls WHERE euribor3m BETWEEN 0.6 AND 1.5
UNION ALL SELECT 'euribor3m', 'high', $_rate FROM calls WHERE euribor3m >= 4.8
UNION ALL SELECT 'emp_var_rate', 'negative', $_rate FROM calls WHERE emp_var_rate < 0
UNION ALL SELECT 'emp_var_rate', 'other', $_rate FROM calls WHERE emp_var_rate >= 0
UNION ALL SELECT 'pdays', 'recent', $_rate FROM calls WHERE pdays < 30
UNION ALL SELECT 'pdays', 'never', $_rate FROM calls WHERE pdays = 999
