-- How content keys write each number: shortest form, scientific below 0.001 and from ten million.
SELECT number,
       CASE WHEN number = 0 OR (abs(number) >= 1e-3 AND abs(number) < 1e7) THEN number::VARCHAR
            ELSE regexp_replace(printf('%.14e', number), '(\.\d+?)0*e\+?(-?)0*', '\1E\2')
       END AS key_text
FROM (SELECT number FROM numbers_by_spelling UNION SELECT 0.0::DOUBLE)
