SELECT entity AS entity_name,
       CASE issue_type
           WHEN 'Not_valid_segment_or_null' THEN 'segment'
           WHEN 'non_us_country' THEN 'country'
           WHEN 'unparseable_sales' THEN 'sales_amount'
           WHEN 'negative_sales' THEN 'sales_amount'
           ELSE regexp_replace(
               issue_type, '^(null|invalid|unparseable|empty)_|_or_not_valid$', '', 'g')
       END AS field_affected,
       issue_type, sum(issue_count)::BIGINT AS rejected_record_count
FROM issues_by_source_file
GROUP BY entity, issue_type
