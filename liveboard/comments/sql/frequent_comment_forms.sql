SELECT
    trim(translate(
        regexp_replace(comm, '[0-9]+', '#', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), ' ') AS line_form,
    count(*) AS approx_lines
FROM $allowed_lines
GROUP BY line_form
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
