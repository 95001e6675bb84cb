SELECT file_name, line_no, strict_times[found_at[7]] AS strict_time,
  lenient_times[found_at[7]] AS lenient_time, hour(lenient_time)::INT AS pickup_hour,
  (isodow(lenient_time) - 1)::INT AS pickup_weekday
FROM {{trip_split_lines}} WHERE source = 'trip_lines' AND is_data AND found_at[7] <= len(fields)
