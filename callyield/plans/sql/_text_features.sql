job, marital, education, credit_default, housing, loan, contact, month, day_of_week, poutcome
