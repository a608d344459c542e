-- Rows of the example country.
SELECT * FROM responses WHERE UserCountry3 = 'MEN'
