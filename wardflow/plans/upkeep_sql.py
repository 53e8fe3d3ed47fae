"""DuckDB SQL reference implementation of the drift job in :mod:`wardflow.plans.upkeep`."""

from wardflow.plans import shared_sql as sql
from wardflow.schema import CODE_FIELDS, MEASURE_FIELDS, TEXT_PREDICTORS

_CATEGORY_BIN = "CASE WHEN @ IS NULL THEN 'null' WHEN @ IN (SELECT @ FROM baseline) THEN '=' || @ ELSE 'other' END"
_DECILES = """coalesce((
    SELECT list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10])
    FROM (SELECT list(@ ORDER BY @) AS sorted FROM baseline WHERE @ IS NOT NULL)
), [])"""
_MEASURE_BIN = (
    "if(@ IS NULL, 'null', len(list_filter(cuts, lambda cut: cut < @))::VARCHAR)"
)
_BINNED = "SELECT is_recent, week_start, '@' AS column_name, {} AS bin FROM {}"

PREDICTOR_DRIFT = f"""
    WITH baseline AS MATERIALIZED {sql.MODEL_READY},
    records AS MATERIALIZED (
        SELECT *, false AS is_recent FROM baseline
        UNION ALL BY NAME
        SELECT * REPLACE ({sql.NORMALIZED_TEXT_COLUMNS}), true AS is_recent, date_trunc('week', sent_at)::DATE AS week_start
        FROM {sql.DEDUPED_MESSAGES}
    ), binned AS MATERIALIZED (
        {sql.union(_BINNED.format(_CATEGORY_BIN, "records"), [*CODE_FIELDS, *TEXT_PREDICTORS])} UNION ALL
        {sql.union(_BINNED.format(_MEASURE_BIN, f"(SELECT *, {_DECILES} AS cuts FROM records)"), MEASURE_FIELDS)}
    ), counted AS (
        SELECT weeks.week_start, column_name, bin, messages,
            count(*) FILTER (is_recent AND binned.week_start IS NOT DISTINCT FROM weeks.week_start) AS in_week,
            count(*) FILTER (NOT is_recent) / nullif((SELECT count(*) FROM baseline), 0) AS baseline_share
        FROM binned, (SELECT week_start, count(*) AS messages FROM records WHERE is_recent GROUP BY ALL) weeks
        GROUP BY 1, 2, 3, 4
    )
    SELECT week_start, column_name, messages, sum(if(bin = 'null', in_week, 0))::BIGINT AS null_count,
        sum((w - b) * ln(w / b)) FILTER (baseline_share IS NOT NULL) AS psi
    FROM (SELECT *, greatest(in_week / messages, 0.0001) AS w, greatest(baseline_share, 0.0001) AS b FROM counted)
    GROUP BY 1, 2, 3
"""
