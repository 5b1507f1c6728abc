"""DuckDB reference queries that compute the staging jobs' expected output from source tables."""

CSV_STAGE_ROUND_TRIP = """
SELECT nullif(id, '') AS id, nullif(description, '') AS description, nullif(address, '') AS address,
       nullif(type, '') AS type, total_likes, created_at, updated_at, deleted_at,
       updated_at::DATE AS file_date
FROM complaints
"""

STAGED_FILE_MANIFEST = r"""
SELECT file_path,
       CASE WHEN ends_with(prefix, 'facts') THEN 'facts.' || prefix
            WHEN prefix <> '' THEN 'dim_tables.dim_' || prefix END AS destination,
       CASE WHEN regexp_full_match(ending, '\d{4}-\d\d-\d\d') AND ending >= '0001'
            THEN TRY_CAST(ending AS DATE) END AS file_date,
       CASE WHEN destination LIKE 'dim%' THEN strftime(file_date, '%Y%m%d') END AS partition_id,
       data_records
FROM (
    SELECT file_path, split_part(file_path, '/', -1) AS name,
           regexp_extract(
               name,
               '^(complaint_facts|news_facts|complaints|admins|users|complaint_processes|news)'
           ) AS prefix,
           split_part(split_part(name, '_', -1), '.', 1) AS ending,
           count(*) FILTER (NOT is_header) AS data_records
    FROM staged_records GROUP BY file_path
)
"""

# Each table's fields by position, with their value formats.
AUDIT_FIELDS = "created_at:time updated_at:time deleted_at:time"
FIELD_LISTS = f"""(VALUES
    ('facts.complaint_facts', 'user_id:int complaint_id:text complaint_process_id:int admin_id:int
        total_complaints:int sum_verification:int sum_onprogress:int sum_resolved:int
        sum_rejected:int sum_deleted:int sum_public:int sum_private:int process_time:float
        user_rejected_complaints:int user_resolved_complaints:int last_complaints:text'),
    ('facts.news_facts', 'admin_id:int news_id:int least_followed_category:text
        least_followed_category_likes:int most_followed_category:text
        most_followed_category_likes:int last_created_news:time'),
    ('dim_tables.dim_complaints',
        'id:text description:text address:text type:text total_likes:int {AUDIT_FIELDS}'),
    ('dim_tables.dim_admins',
        'id:int name:text email:text telephone_number:int is_super_admin:flag {AUDIT_FIELDS}'),
    ('dim_tables.dim_users', 'id:int name:text email:text telephone_number:int {AUDIT_FIELDS}'),
    ('dim_tables.dim_complaint_processes',
        'id:int complaint_id:text status:text message:text {AUDIT_FIELDS}'),
    ('dim_tables.dim_news', 'id:int category:text title:text total_likes:int {AUDIT_FIELDS}')
) field_lists(destination, field_list)"""

FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*),'

SPLIT_RECORDS = rf"""
SELECT record_id, file_path, destination, file_date,
       regexp_split_to_array(field_list, '\s+') AS layout,
       [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(raw_text || ',', '{FIELD_PATTERN}', 1)] AS f,
       regexp_full_match(raw_text || ',', '({FIELD_PATTERN})+') AND len(f) = len(layout) AS is_shaped
FROM staged_records JOIN ({STAGED_FILE_MANIFEST}) USING (file_path)
JOIN {FIELD_LISTS} USING (destination)
WHERE NOT is_header AND file_date IS NOT NULL
"""

IS_WELL_TYPED = r"""CASE kind
    WHEN 'int' THEN regexp_full_match(value, '-?\d+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
    WHEN 'float' THEN regexp_full_match(value, '-?\d+(\.\d+)?')
    WHEN 'flag' THEN value IN ('0', '1')
    WHEN 'time' THEN regexp_full_match(value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}\.\d{3}')
        AND value >= '0001' AND TRY_CAST(value AS TIMESTAMP) IS NOT NULL
    ELSE true END"""

STAGED_REJECTS = f"""
WITH records AS ({SPLIT_RECORDS}), cells AS (
    SELECT *, split_part(spec, ':', 1) AS column_name, split_part(spec, ':', 2) AS kind
    FROM (
        SELECT record_id, file_path, file_date, unnest(layout) AS spec, unnest(f) AS value,
               generate_subscripts(f, 1) AS place
        FROM records WHERE is_shaped
    )
), faults AS (
    SELECT *, CASE
        WHEN value IS NOT NULL AND NOT {IS_WELL_TYPED} THEN 1
        WHEN value IS NULL AND column_name IN ('created_at', 'updated_at') THEN 2
        WHEN column_name = 'updated_at' AND value[:10] <> file_date::VARCHAR THEN 3 END AS fault
    FROM cells
)
SELECT record_id, file_path, ['type', 'required', 'day'][fault] AS reason, column_name
FROM faults WHERE fault IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY fault, place) = 1
UNION ALL
SELECT record_id, file_path, 'shape', NULL FROM records WHERE NOT is_shaped
"""

STAGED_FOLDER_LOAD = f"""
WITH files AS (
    SELECT *, CASE
        WHEN destination IS NULL THEN 'ignored'
        WHEN file_date IS NULL OR file_path IN (SELECT file_path FROM ({STAGED_REJECTS}))
        THEN 'failed' ELSE 'loaded' END AS outcome
    FROM ({STAGED_FILE_MANIFEST})
)
SELECT file_path, destination, outcome, if(outcome = 'loaded', data_records, 0) AS rows_loaded,
       if(EXISTS (
           SELECT 1 FROM files later
           WHERE later.outcome = 'loaded' AND later.file_path > files.file_path
             AND later.destination = files.destination
             AND later.partition_id IS NOT DISTINCT FROM files.partition_id
       ), 0, rows_loaded) AS rows_remaining
FROM files
"""

REMAINING_RECORDS = f"""
SELECT * FROM ({SPLIT_RECORDS})
WHERE file_path IN (SELECT file_path FROM ({STAGED_FOLDER_LOAD}) WHERE rows_remaining > 0)
"""

STAGED_COMPLAINTS_LOAD = f"""
SELECT f[1] AS id, f[2] AS description, f[3] AS address, f[4] AS type,
       TRY_CAST(f[5] AS BIGINT) AS total_likes, TRY_CAST(f[6] AS TIMESTAMP) AS created_at,
       TRY_CAST(f[7] AS TIMESTAMP) AS updated_at, TRY_CAST(f[8] AS TIMESTAMP) AS deleted_at,
       file_date AS updated_date
FROM ({REMAINING_RECORDS}) WHERE destination = 'dim_tables.dim_complaints'
"""

STAGED_FACT_LOAD = f"""
SELECT n[1] AS user_id, f[2] AS complaint_id, n[3] AS complaint_process_id, n[4] AS admin_id,
       n[5] AS total_complaints, n[6] AS sum_verification, n[7] AS sum_onprogress,
       n[8] AS sum_resolved, n[9] AS sum_rejected, n[10] AS sum_deleted, n[11] AS sum_public,
       n[12] AS sum_private, TRY_CAST(f[13] AS DOUBLE) AS process_time,
       n[14] AS user_rejected_complaints, n[15] AS user_resolved_complaints,
       f[16] AS last_complaints, file_date::TIMESTAMP AS updated_at
FROM (SELECT *, [TRY_CAST(x AS BIGINT) FOR x IN f] AS n FROM ({REMAINING_RECORDS}))
WHERE destination = 'facts.complaint_facts'
"""
