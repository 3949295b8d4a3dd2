SELECT
    subscriber_id,
    nullif(msisdn, '') AS msisdn,
    CASE WHEN age BETWEEN 0 AND 100 THEN age END AS age,
    nullif(gender, '') AS gender,
    nullif(marital_status, '') AS marital_status,
    CASE customer_language WHEN 'Francais' THEN 'Français' ELSE nullif(customer_language, '') END AS customer_language,
    nullif(contact_city, '') AS contact_city
FROM sociodemo
WHERE subscriber_id IS NOT NULL
