-- Clean samples of both sources, stated in DuckDB SQL over the raw tables.
WITH stream AS (
    SELECT recording_id, line_no, any_value(rel_ms) AS rel_ms, any_value(hr) AS hr, any_value(spo2) AS spo2
    FROM trend_samples GROUP BY recording_id, line_no
), headers AS (
    SELECT file_path,
           list_transform(regexp_extract_all(',' || regexp_replace(regexp_replace(line, '^' || chr(65279), ''),
                                                                   chr(13) || '$', ''),
                                             ',("[^"]*"|[^,]*)', 1),
                          lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS names
    FROM export_lines WHERE line_no = 0
), positions AS (
    SELECT file_path, list_position(names, 'RelativeTimeMilliseconds') AS it, list_position(names, 'HR') AS ih,
           list_position(names, 'SpO2') AS isp, len(names) AS n_header
    FROM headers
), data_lines AS (
    SELECT l.file_path, l.line_no, regexp_replace(l.line, chr(13) || '$', '') AS line, p.it, p.ih, p.isp, p.n_header,
           (p.it IS NOT NULL AND p.ih IS NOT NULL AND p.isp IS NOT NULL) AS has_required,
           trim(l.line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank
    FROM export_lines l JOIN positions p USING (file_path)
    WHERE l.line_no > 0
), split_lines AS (
    SELECT *, regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1) AS f FROM data_lines
), files AS (
    SELECT CAST(regexp_extract(file_path, 'trend_([0-9]+)\.csv$', 1) AS BIGINT) AS recording_id, line_no,
           regexp_replace(f[it], '^"(.*)"$', '\1') AS rel_ms, regexp_replace(f[ih], '^"(.*)"$', '\1') AS hr,
           regexp_replace(f[isp], '^"(.*)"$', '\1') AS spo2
    FROM split_lines WHERE has_required AND NOT blank
), raw AS (
    SELECT recording_id, line_no, rel_ms, hr, spo2 FROM stream
    UNION ALL
    SELECT recording_id, line_no, rel_ms, hr, spo2 FROM files
), parsed AS (
    SELECT recording_id, line_no, CASE WHEN regexp_full_match(trim(rel_ms, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(trim(rel_ms, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(rel_ms, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS t_ms, CASE WHEN regexp_full_match(trim(hr, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(trim(hr, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(hr, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS hr, CASE WHEN regexp_full_match(trim(spo2, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(trim(spo2, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(spo2, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS spo2 FROM raw
), clean AS (
    SELECT * FROM parsed WHERE t_ms IS NOT NULL
), steps AS (
    SELECT recording_id, t_ms - lag(t_ms) OVER (PARTITION BY recording_id ORDER BY t_ms, line_no) AS step FROM clean
)
SELECT recording_id, CAST(count(*) - 1 AS BIGINT) AS n_steps, CAST(median(step) AS DOUBLE) AS dt_all_ms
FROM steps GROUP BY recording_id
