SELECT * FROM date_members QUALIFY rank() OVER (ORDER BY date_key) <= 20
