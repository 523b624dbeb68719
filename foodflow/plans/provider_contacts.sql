-- Providers of one city (default parameter value).
SELECT name, type, contact FROM providers WHERE city = 'Quarfanholm'
