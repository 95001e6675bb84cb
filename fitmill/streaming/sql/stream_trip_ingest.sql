SELECT file_name, line_no, status, if(status = 'kept', id, NULL) AS id,
  if(status = 'kept', pickup_datetime, NULL) AS pickup_datetime,
  if(status = 'kept', label, NULL) AS label
FROM {{lines_by_position}}
