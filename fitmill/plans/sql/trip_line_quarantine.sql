SELECT source, file_name, line_no, line, status AS reason
FROM {{lines_by_name}} WHERE status <> 'kept'
