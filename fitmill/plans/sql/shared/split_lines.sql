-- The table `lines` with its headers marked, and every field read as text, number and time.
SELECT *,
  line <> arg_min(line, line_no) OVER (PARTITION BY source, file_name) AS is_data,
  line_no = min(line_no) OVER (PARTITION BY source, file_name) AS is_first,
  [lower(v) FOR v IN arg_min(trimmed, line_no) OVER (PARTITION BY source, file_name)] AS names,
  [CASE WHEN regexp_full_match(v, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
        THEN try_cast(v AS DOUBLE) END FOR v IN trimmed] AS numbers,
  [CASE WHEN regexp_full_match(v, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:[0-5]?\d')
        THEN try_strptime(v, '%Y-%m-%d %H:%M:%S') END FOR v IN spaced] AS strict_times,
  [CASE WHEN regexp_full_match(
          v, ' ?(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}) \d\d?:\d\d?(:[0-5]?\d)? ?')
        THEN try_strptime(trim(v),
          ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
   END FOR v IN spaced] AS lenient_times
FROM (
  SELECT *,
    [regexp_replace(v, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR v IN fields] AS trimmed,
    [regexp_replace(v, '[\pZ\t-\r\x85]+', ' ', 'g') FOR v IN fields] AS spaced
  FROM (
    SELECT *,
      CASE WHEN line = '' THEN [] ELSE [
        CASE WHEN starts_with(v, '"')
             THEN replace(regexp_extract(v, '^"((?:[^"]|"")*)', 1), '""', '"')
                  || regexp_replace(v, '^"(?:[^"]|"")*"?', '')
             ELSE v END
        FOR v IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] END AS fields
    FROM lines))
