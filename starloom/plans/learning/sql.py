"""DuckDB reference query for frequent bundles, built recursively one service at a time."""

SERVICE_BUNDLES = """
WITH RECURSIVE baskets AS (SELECT count(DISTINCT sessionid) AS n FROM oltp_session_services),
links AS (
    SELECT sessionid, serviceid, count(*) OVER (PARTITION BY serviceid) / (FROM baskets) AS share
    FROM oltp_session_services
),
contained AS (
    SELECT sessionid, [serviceid] AS ids, share AS by_chance FROM links
    UNION ALL
    SELECT sessionid, list_append(c.ids, serviceid), by_chance * share
    FROM contained c JOIN links USING (sessionid) WHERE serviceid > c.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY c.ids, serviceid) >= greatest(3, (FROM baskets) / 200)
)
SELECT array_to_string(ids, ',') AS service_ids, len(ids)::INT AS bundle_size, count(*) AS sessions,
       count(*) / (FROM baskets) AS support, count(*) / (FROM baskets) / min(by_chance) AS lift
FROM contained WHERE len(ids) > 1 GROUP BY ids
"""
