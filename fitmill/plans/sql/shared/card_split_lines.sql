-- Card lines, split, with `is_bad` for data lines that are not 31 or more numbers.
WITH lines AS (SELECT 'card_lines' AS source, * FROM card_lines)
SELECT *, is_data AND (len(numbers) < 31 OR list_count(numbers) < len(numbers)) AS is_bad
FROM {{split_lines}}
