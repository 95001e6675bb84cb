-- The data lines of the card files without a bad line.
SELECT file_name, line_no, numbers FROM {{card_split_lines}}
QUALIFY is_data AND NOT bool_or(is_bad) OVER (PARTITION BY file_name)
