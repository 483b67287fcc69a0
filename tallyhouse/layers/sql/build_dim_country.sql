SELECT * FROM country_members
