"""SQL (DuckDB dialect) stating exactly what some jobs return.

Each text runs over the landed tables registered as views under their own names
(``frame_records``, ``alert_records``, ``video_files``) and is written independently of the
DataFrame code, as a second statement of the same rules.  Jobs whose results depend on decoding
image or clip payloads have no entry; their tests compare with NumPy instead.
"""

from __future__ import annotations

# Validated frame messages, shared by the frame queries below.
_FRAME_MESSAGES = """
WITH msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_records
), hdr AS (
  SELECT topic, "partition", "offset", decode(key) AS camera_id, value,
         timezone('UTC', "timestamp") AS record_ts,
         decode(list_filter(headers, lambda h: h.key = 'ts')[1].value) AS ts_text,
         decode(list_filter(headers, lambda h: h.key = 'frame_id')[1].value) AS frame_id
  FROM msg
), cls AS (
  SELECT *,
         CASE WHEN regexp_full_match(ts_text, '[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS ts_ms,
         CASE
           WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_payload'
           WHEN ts_text IS NULL OR NOT regexp_full_match(ts_text, '[0-9]+')
                OR TRY_CAST(ts_text AS BIGINT) IS NULL
                OR TRY_CAST(ts_text AS BIGINT) > 9223372036854775 THEN 'bad_ts'
           WHEN frame_id IS NULL OR frame_id = '' THEN 'no_frame_id'
         END AS reason
  FROM hdr
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY camera_id, frame_id ORDER BY "partition", "offset") AS rn
  FROM cls WHERE reason IS NULL
)
"""

PARSE_FRAME_RECORDS_SQL = _FRAME_MESSAGES + """
SELECT camera_id, frame_id, make_timestamp(ts_ms * 1000) AS ts, record_ts, "partition", "offset", value AS payload
FROM ranked WHERE rn = 1
"""

FRAME_REJECTS_SQL = _FRAME_MESSAGES + """
SELECT "partition", "offset", camera_id, reason FROM cls WHERE reason IS NOT NULL
UNION ALL
SELECT "partition", "offset", camera_id, 'repeat' FROM ranked WHERE rn > 1
"""

LATE_FRAMES_SQL = _FRAME_MESSAGES + """
SELECT camera_id, frame_id, make_timestamp(ts_ms * 1000) AS ts, record_ts,
       CAST(floor((epoch_us(record_ts) - ts_ms * 1000) / 1000) AS BIGINT) AS late_ms
FROM ranked WHERE rn = 1 AND epoch_us(record_ts) - ts_ms * 1000 > 5000000
"""

# Alert messages with their parsed fields and dead-letter reason.
_ALERT_MESSAGES = r"""
WITH msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM alert_records
), txt AS (
  SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS raw FROM msg
), js AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw END AS s FROM txt
), doc AS (
  SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS is_obj FROM js
), f AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(s, '$.event_time') END AS t_type,
    CASE WHEN is_obj THEN json_extract_string(s, '$.event_time') END AS t_text,
    CASE WHEN is_obj THEN json_type(s, '$.confidence') END AS c_type,
    CASE WHEN is_obj THEN json_extract_string(s, '$.confidence') END AS c_text,
    CASE WHEN is_obj THEN json_type(s, '$.camera_id') END AS cam_type,
    CASE WHEN is_obj THEN json_extract_string(s, '$.camera_id') END AS cam_text,
    CASE WHEN is_obj THEN json_type(s, '$.label') END AS label_type,
    CASE WHEN is_obj THEN json_extract_string(s, '$.label') END AS label_text
  FROM doc
), p AS (
  SELECT *,
    CASE
      WHEN t_type IS NULL THEN 0
      WHEN t_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(t_text AS BIGINT)
      WHEN t_type = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(t_text AS DOUBLE)) AS BIGINT)
      WHEN t_type = 'VARCHAR' AND regexp_full_match(t_text, '[0-9]+') THEN TRY_CAST(t_text AS BIGINT)
      WHEN t_type = 'VARCHAR' AND regexp_full_match(t_text,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
        THEN epoch_ms(TRY_CAST(t_text AS TIMESTAMPTZ))
    END AS event_time_ms,
    CASE
      WHEN c_type IS NULL THEN 0.0
      WHEN c_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(c_text AS DOUBLE)
      WHEN c_type = 'VARCHAR' AND regexp_full_match(c_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(c_text AS DOUBLE)
    END AS confidence,
    CASE WHEN cam_type IS NULL THEN '' WHEN cam_type = 'NULL' THEN NULL ELSE cam_text END AS camera_id,
    CASE WHEN label_type IS NULL THEN '' WHEN label_type = 'NULL' THEN NULL ELSE label_text END AS label
  FROM f
), r AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'not_object'
         WHEN event_time_ms IS NULL THEN 'bad_event_time'
         WHEN confidence IS NULL THEN 'bad_confidence' END AS reason
  FROM p
), parsed AS (
  SELECT "partition", "offset", "timestamp", camera_id, event_time_ms,
         make_timestamp(event_time_ms * 1000) AS event_time, label, confidence
  FROM r WHERE reason IS NULL
)
"""

PARSE_ALERT_RECORDS_SQL = _ALERT_MESSAGES + """
SELECT "partition", "offset", camera_id, event_time_ms, event_time, label, confidence FROM parsed
"""

ALERT_DEAD_LETTERS_SQL = _ALERT_MESSAGES + """
SELECT "partition", "offset", value, reason FROM r WHERE reason IS NOT NULL
"""

FILTER_ALERTS_SQL = _ALERT_MESSAGES + """
SELECT "partition", "offset", camera_id, event_time, confidence FROM parsed
WHERE label = 'Fight' AND CAST(confidence AS FLOAT) >= CAST(0.6 AS FLOAT)
"""

PLAN_HIGHLIGHTS_SQL = _ALERT_MESSAGES + """
SELECT "partition", "offset", camera_id,
       printf('%.3f', greatest(0, event_time_ms - 2000) / 1000.0) AS start_s,
       4 AS duration_s,
       'highlights/' || coalesce(camera_id, 'None') || '_' || CAST(event_time_ms AS VARCHAR) || '.mp4' AS clip_path
FROM parsed
"""

RECENT_ALERTS_SQL = _ALERT_MESSAGES + """
SELECT CAST(row_number() OVER (ORDER BY timezone('UTC', "timestamp") DESC, event_time DESC,
                               "partition" DESC, "offset" DESC) AS INTEGER) AS rank,
       event_time AS "Time", camera_id AS "Cam", printf('%.2f', confidence) AS "Conf"
FROM parsed WHERE confidence >= 0.6
ORDER BY rank LIMIT 50
"""

ALERT_DELIVERY_DELAY_SQL = _ALERT_MESSAGES + """
SELECT camera_id, count(*) AS alerts,
       min((epoch_us("timestamp") - event_time_ms * 1000) / 1000.0) AS min_ms,
       avg((epoch_us("timestamp") - event_time_ms * 1000) / 1000.0) AS avg_ms,
       max((epoch_us("timestamp") - event_time_ms * 1000) / 1000.0) AS max_ms
FROM parsed WHERE event_time_ms <> 0 GROUP BY camera_id
"""

_SCAN = r"""
WITH listed AS (
  SELECT path,
         split_part(path, '/', -3) AS split,
         split_part(path, '/', -2) AS class_name,
         regexp_extract(path, '\.([^./]*)$', 1) AS ext
  FROM video_files
), scanned AS (
  SELECT path, split, class_name,
         CASE class_name WHEN 'NonFight' THEN 0 WHEN 'Fight' THEN 1 END AS label
  FROM listed
  WHERE ext IN ('mp4', 'avi', 'mkv', 'flv', 'webm') AND class_name IN ('NonFight', 'Fight')
)
"""

SCAN_VIDEOS_SQL = _SCAN + "SELECT path, split, class_name, CAST(label AS INTEGER) AS label FROM scanned"

ENCODE_LABELS_SQL = _SCAN + """
SELECT path, class_name, CAST(label AS INTEGER) AS label,
       CASE label WHEN 0 THEN [1, 0] ELSE [0, 1] END AS one_hot
FROM scanned
"""

CLASS_DISTRIBUTION_SQL = _SCAN + """
SELECT split, class_name, count(*) AS clips FROM scanned GROUP BY ROLLUP (split, class_name)
"""

ORACLE_SQL = {
    "parse_frame_records": PARSE_FRAME_RECORDS_SQL,
    "frame_rejects": FRAME_REJECTS_SQL,
    "late_frames": LATE_FRAMES_SQL,
    "parse_alert_records": PARSE_ALERT_RECORDS_SQL,
    "alert_dead_letters": ALERT_DEAD_LETTERS_SQL,
    "filter_alerts": FILTER_ALERTS_SQL,
    "plan_highlights": PLAN_HIGHLIGHTS_SQL,
    "recent_alerts": RECENT_ALERTS_SQL,
    "alert_delivery_delay": ALERT_DELIVERY_DELAY_SQL,
    "scan_videos": SCAN_VIDEOS_SQL,
    "encode_labels": ENCODE_LABELS_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
}

# Listed clips with the NPY header read from the hex text of the bytes (versions 1 to 3).
_PROBE = _SCAN + r"""
, f AS (
  SELECT s.path, s.split, s.class_name, s.label, hex(v.content) AS h, octet_length(v.content) AS len
  FROM scanned s JOIN video_files v USING (path)
), g AS (
  SELECT *,
    CASE WHEN len >= 10 AND substr(h, 1, 12) = '934E554D5059' AND substr(h, 13, 2) = '01'
           THEN ('0x' || substr(h, 17, 2))::BIGINT + 256 * ('0x' || substr(h, 19, 2))::BIGINT
         WHEN len >= 12 AND substr(h, 1, 12) = '934E554D5059' AND substr(h, 13, 2) IN ('02', '03')
           THEN ('0x' || substr(h, 17, 2))::BIGINT + 256 * ('0x' || substr(h, 19, 2))::BIGINT
                + 65536 * ('0x' || substr(h, 21, 2))::BIGINT + 16777216 * ('0x' || substr(h, 23, 2))::BIGINT
    END AS hlen,
    CASE WHEN substr(h, 13, 2) = '01' THEN 10 ELSE 12 END AS start
  FROM f
), hd AS (
  SELECT *, CASE WHEN hlen IS NOT NULL AND len >= start + hlen
                 THEN try(decode(unhex(substr(h, 2 * start + 1, 2 * hlen)))) END AS header
  FROM g
), sh AS (
  SELECT *,
    TRY_CAST(regexp_extract(header, '''shape'': \(([0-9]+), ([0-9]+), ([0-9]+), 3\)', 1) AS BIGINT) AS n,
    TRY_CAST(regexp_extract(header, '''shape'': \(([0-9]+), ([0-9]+), ([0-9]+), 3\)', 2) AS BIGINT) AS hh,
    TRY_CAST(regexp_extract(header, '''shape'': \(([0-9]+), ([0-9]+), ([0-9]+), 3\)', 3) AS BIGINT) AS ww,
    regexp_matches(header, '''descr'': ''[|<>]?u1''') AND regexp_matches(header, '''fortran_order'': False') AS ok
  FROM hd
), probed AS (
  SELECT path, split, class_name, label,
         coalesce(ok AND n IS NOT NULL AND len = start + hlen + n * hh * ww * 3, false) AS readable, n, hh, ww
  FROM sh
)
"""

PROBE_VIDEOS_SQL = _PROBE + """
SELECT path, readable, CAST(CASE WHEN readable THEN n ELSE 0 END AS INTEGER) AS n_frames,
       CAST(CASE WHEN readable THEN hh END AS INTEGER) AS height,
       CAST(CASE WHEN readable THEN ww END AS INTEGER) AS width
FROM probed
"""

SAMPLE_UNIFORM_SQL = _PROBE + """
SELECT path, CAST(pos AS INTEGER) AS pos, CAST(pos * greatest(n // 16, 1) AS INTEGER) AS frame_idx
FROM probed, range(16) AS r(pos)
WHERE readable AND n >= 16
"""

# Seeded start: the first 52 bits of md5('42' || chr(1) || path) as a fraction of 2^52.
SAMPLE_CONTIGUOUS_SQL = _PROBE + """
, starts AS (
  SELECT path, n,
    CASE WHEN n >= 10 THEN CAST(floor(CAST(('0x' || substr(md5('42' || chr(1) || path), 1, 13))::BIGINT AS DOUBLE)
                                      / 4503599627370496.0 * (n - 9)) AS BIGINT)
         ELSE 0 END AS s
  FROM probed WHERE readable AND n > 0
)
SELECT path, CAST(pos AS INTEGER) AS pos, CAST(least(s + pos, n - 1) AS INTEGER) AS frame_idx
FROM starts, range(10) AS r(pos)
"""

RETIME_FRAMES_SQL = _PROBE + """
SELECT path, CAST(i AS INTEGER) AS frame_idx,
       make_timestamp((epoch_ms(TIMESTAMP '2026-03-02 18:00:00') + CAST(floor(i * 1000 / 10) AS BIGINT)) * 1000) AS ts
FROM probed, range(n) AS r(i)
WHERE readable
"""

VALIDATION_SPLIT_SQL = _PROBE + """
, usable AS (SELECT path FROM probed WHERE split = 'train' AND readable AND n >= 16)
SELECT path,
       CASE WHEN row_number() OVER (ORDER BY path) - 1 < floor(count(*) OVER () * 0.8) THEN 'train'
            ELSE 'validation' END AS subset
FROM usable
"""

ORACLE_SQL.update({
    "probe_videos": PROBE_VIDEOS_SQL,
    "sample_uniform": SAMPLE_UNIFORM_SQL,
    "sample_contiguous": SAMPLE_CONTIGUOUS_SQL,
    "retime_frames": RETIME_FRAMES_SQL,
    "validation_split": VALIDATION_SPLIT_SQL,
})

# Clip brightness: every data byte of every frame, averaged, × 100 / 255; P(Fight) of the intensity
# head stated as 1 / (1 + exp(5 - m / 10)).
_SCORED = _PROBE + r"""
, sized AS (
  SELECT p.path, p.label, p.n, p.hh, p.ww, g.h, g.start, g.hlen
  FROM probed p JOIN g USING (path) WHERE p.readable
), summed AS (
  SELECT path, label, n * hh * ww * 3 AS nbytes,
         list_sum(list_transform(regexp_extract_all(substr(h, 2 * (start + hlen) + 1), '..'),
                                 lambda b: ('0x' || b)::BIGINT)) AS total
  FROM sized
), scored AS (
  SELECT path, CAST(label AS INTEGER) AS label,
         1.0 / (1.0 + exp(5.0 - (CAST(total AS DOUBLE) * 100.0 / (255.0 * nbytes)) / 10.0)) AS p_fight
  FROM summed
), preds AS (
  SELECT path, label, p_fight, CAST(CASE WHEN p_fight >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted FROM scored
)
"""

SCORE_VIDEOS_SQL = _SCORED + "SELECT path, label, p_fight, predicted FROM preds"

ACCURACY_SQL = _SCORED + """
SELECT count(*) AS n, count(*) FILTER (WHERE label = predicted) AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = predicted) / count(*) END AS accuracy
FROM preds
"""

CROSS_ENTROPY_SQL = _SCORED + """
SELECT count(*) AS n,
       avg(-ln(least(greatest(CASE WHEN label = 1 THEN p_fight ELSE 1 - p_fight END, 1e-7), 1 - 1e-7))) AS loss
FROM preds
"""

CONFUSION_MATRIX_SQL = _SCORED + """
, grid AS (SELECT CAST(t AS INTEGER) AS true_label, CAST(p AS INTEGER) AS predicted FROM range(2) a(t), range(2) b(p))
SELECT g.true_label, g.predicted, count(x.path) AS count
FROM grid g LEFT JOIN preds x ON x.label = g.true_label AND x.predicted = g.predicted
GROUP BY g.true_label, g.predicted
"""

_ROC = _SCORED + """
, per AS (
  SELECT p_fight AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM preds GROUP BY p_fight
), tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM per
), cum AS (
  SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS cp, sum(neg) OVER (ORDER BY threshold DESC) AS cn
  FROM per
)
"""

ROC_CURVE_SQL = _ROC + """
SELECT threshold, CASE WHEN N > 0 THEN cn / N END AS fpr, CASE WHEN P > 0 THEN cp / P END AS tpr FROM cum, tot
UNION ALL
SELECT 'Infinity'::DOUBLE, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM tot
"""

ROC_AUC_SQL = _ROC + """
SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (2 * cp - pos) / (2.0 * P * N)) END AS auc FROM cum, tot
"""

ORACLE_SQL.update({
    "score_videos": SCORE_VIDEOS_SQL,
    "accuracy": ACCURACY_SQL,
    "cross_entropy": CROSS_ENTROPY_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "roc_curve": ROC_CURVE_SQL,
    "roc_auc": ROC_AUC_SQL,
})

# Per-class counts and rates over a prediction set named `ev` (defined by the caller's CTE).
_REPORT_PARTS = """
, rc AS (
  SELECT k AS cls, count(*) FILTER (WHERE ev.label = k AND ev.predicted = k) AS tp,
         count(*) FILTER (WHERE ev.predicted = k) AS pp, count(*) FILTER (WHERE ev.label = k) AS ap
  FROM range(2) r(k) LEFT JOIN ev ON true GROUP BY k
), rm AS (
  SELECT cls, ap, CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS prec, CASE WHEN ap > 0 THEN tp / ap ELSE 0.0 END AS rec
  FROM rc
), rf AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1 FROM rm
), rtot AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = predicted) AS ok FROM ev)
"""

CLASSIFICATION_REPORT_SQL = _SCORED + ", ev AS (SELECT * FROM preds)" + _REPORT_PARTS + """
SELECT CASE cls WHEN 0 THEN 'NonFight' ELSE 'Fight' END AS "row", prec AS precision, rec AS recall, f1, ap AS support
FROM rf
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN ok / n ELSE 0.0 END, n FROM rtot
UNION ALL SELECT 'macro avg', avg(prec), avg(rec), avg(f1), max(n) FROM rf, rtot
UNION ALL SELECT 'weighted avg', CASE WHEN max(n) > 0 THEN sum(prec * ap) / max(n) ELSE 0.0 END,
                 CASE WHEN max(n) > 0 THEN sum(rec * ap) / max(n) ELSE 0.0 END,
                 CASE WHEN max(n) > 0 THEN sum(f1 * ap) / max(n) ELSE 0.0 END, max(n) FROM rf, rtot
"""

EVALUATE_VIDEO_CLASSIFIER_SQL = _SCORED + """
, ev AS (SELECT x.* FROM preds x JOIN probed p USING (path) WHERE p.split = 'val')
""" + _REPORT_PARTS + """
, per AS (
  SELECT p_fight AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM ev GROUP BY p_fight
), pn AS (SELECT sum(pos) AS P, sum(neg) AS N FROM per
), cum AS (SELECT pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS cp FROM per
), auc AS (SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (2 * cp - pos) / (2.0 * P * N)) END AS auc
           FROM cum, pn
), loss AS (
  SELECT avg(-ln(least(greatest(CASE WHEN label = 1 THEN p_fight ELSE 1 - p_fight END, 1e-7), 1 - 1e-7))) AS loss
  FROM ev
)
SELECT rtot.n, CASE WHEN rtot.n > 0 THEN rtot.ok / rtot.n END AS accuracy, loss.loss, auc.auc,
       (SELECT avg(f1) FROM rf) AS macro_f1
FROM rtot, loss, auc
"""

ORACLE_SQL.update({
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "evaluate_video_classifier": EVALUATE_VIDEO_CLASSIFIER_SQL,
})

EXPLODE_FRAMES_SQL = _SCORED + """
SELECT path, CAST(i AS INTEGER) AS frame_idx, CAST(hh AS INTEGER) AS height, CAST(ww AS INTEGER) AS width,
       unhex(substr(h, 2 * (start + hlen + i * hh * ww * 3) + 1, 2 * hh * ww * 3)) AS pixels
FROM sized, range(n) AS r(i)
"""

ORACLE_SQL["explode_frames"] = EXPLODE_FRAMES_SQL

# Seeded draw per frame: the first 52 bits of md5('42' || chr(1) || path || chr(1) || frame_idx) over
# 2^52, below one half flips; a flip reverses the 3-byte pixels of every row.
RANDOM_FLIP_SQL = _SCORED + """
, frames AS (
  SELECT path, i AS frame_idx, ww, substr(h, 2 * (start + hlen + i * hh * ww * 3) + 1, 2 * hh * ww * 3) AS px
  FROM sized, range(n) AS r(i)
), drawn AS (
  SELECT *, CAST(('0x' || substr(md5('42' || chr(1) || path || chr(1) || CAST(frame_idx AS VARCHAR)), 1, 13))::BIGINT
                 AS DOUBLE) / 4503599627370496.0 < 0.5 AS flipped
  FROM frames
)
SELECT path, CAST(frame_idx AS INTEGER) AS frame_idx, flipped,
       unhex(CASE WHEN flipped THEN array_to_string(list_transform(
                 regexp_extract_all(px, '.{' || CAST(6 * ww AS VARCHAR) || '}'),
                 lambda rowhex: array_to_string(list_reverse(regexp_extract_all(rowhex, '.{6}')), '')), '')
            ELSE px END) AS pixels
FROM drawn
"""

ORACLE_SQL["random_flip"] = RANDOM_FLIP_SQL
