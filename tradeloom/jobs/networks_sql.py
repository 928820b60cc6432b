"""DuckDB SQL equivalents of the network jobs that can be expressed as terminating recursive CTEs."""

from tradeloom.jobs.shared_sql import build_query

TRADE_BLOCS_SQL = build_query(
    "SELECT year, chapter, country, min(member) AS bloc, count(*) AS bloc_size FROM connected GROUP BY ALL",
    main_suppliers="""
        SELECT year, chapter, importer, exporter FROM import_lines GROUP BY year, chapter, importer, exporter
        QUALIFY row_number() OVER (PARTITION BY year, chapter, importer
                                   ORDER BY sum(primary_value) DESC, exporter) = 1
    """,
    both_ways="""
        SELECT year, chapter, unnest([importer, exporter]) AS member, unnest([exporter, importer]) AS other
        FROM main_suppliers
    """,
    connected="""
        SELECT year, chapter, member AS country, member FROM both_ways
        UNION
        SELECT year, chapter, country, other FROM connected JOIN both_ways USING (year, chapter, member)
    """,
)

BORDER_HOPS_SQL = build_query(
    "SELECT origin, destination, min(steps) AS borders FROM walks WHERE origin <> destination GROUP BY ALL",
    neighbours="SELECT origin, destination FROM directed_gravity WHERE contig = 1 AND origin <> destination",
    walks="""
        SELECT origin, destination, 1 AS steps FROM neighbours
        UNION
        SELECT w.origin, n.destination, steps + 1 FROM walks w JOIN neighbours n ON n.origin = w.destination
        WHERE steps < (SELECT count(DISTINCT origin) FROM neighbours)
    """,
)

ECONOMIC_COMPLEXITY_SQL = build_query(
    """
    SELECT year, node AS exporter, (max(score) FILTER (step = 0))::BIGINT AS diversity,
           max(score) FILTER (step = 18) AS complexity
    FROM reflections WHERE length(node) = 3 GROUP BY ALL
    """,
    specialities="""
        SELECT year, unnest([exporter, cmd_code]) AS node, unnest([cmd_code, exporter]) AS other
        FROM export_shares WHERE export_share >= world_share
    """,
    reflections="""
        SELECT 0 AS step, year, node, count(*)::DOUBLE AS score FROM specialities GROUP BY year, node
        UNION ALL
        SELECT step + 1, year, other, avg(score) FROM reflections JOIN specialities USING (year, node)
        WHERE step < 18 GROUP BY step, year, other
    """,
)
