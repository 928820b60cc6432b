"""DuckDB SQL equivalents of the trade measure jobs."""

from tradeloom.jobs.shared_sql import build_query

TRADE_TOTALS_CUBE_SQL = build_query("""
    SELECT coalesce(year::VARCHAR, '*') AS year, coalesce(importer, '*') AS importer,
           coalesce(exporter, '*') AS exporter, coalesce(chapter, '*') AS chapter, count(*) AS row_count,
           sum(primary_value) AS trade_value, count(DISTINCT cmd_code) AS product_count
    FROM import_lines t GROUP BY CUBE (t.year, t.importer, t.exporter, t.chapter) HAVING count(*) > 0
""")

TOP_PARTNERS_SQL = build_query("""
    SELECT year, importer, row_number() OVER (market ORDER BY trade_value DESC, exporter)::INTEGER AS position,
           exporter, trade_value, trade_value / sum(trade_value) OVER market AS share
    FROM pair_flows WINDOW market AS (PARTITION BY year, importer) QUALIFY position <= 5
""")

IMPORT_CONCENTRATION_SQL = build_query("""
    SELECT year, importer, cmd_code, sum(trade_value) AS trade_value, count(*) AS supplier_count,
           sum(share * share) AS hhi, first(exporter ORDER BY share DESC, exporter) AS top_exporter,
           max(share) AS top_share
    FROM (SELECT *, trade_value / sum(trade_value) OVER (PARTITION BY year, importer, cmd_code) AS share
          FROM product_flows)
    GROUP BY ALL
""")

COMPARATIVE_ADVANTAGE_SQL = build_query(
    "SELECT *, export_share / world_share AS rca FROM export_shares"
)

DOMINANT_EXPORTS_SQL = build_query("""
    SELECT exporter, cmd_code, sum(trade_value) AS estimated_value, sum(sum(trade_value)) OVER () AS total_value
    FROM product_flows GROUP BY exporter, cmd_code QUALIFY estimated_value >= total_value / 10000
""")

EXPORT_SIMILARITY_SQL = build_query("""
    SELECT year, a.exporter AS exporter_a, b.exporter AS exporter_b, count(*) AS common_products,
           sum(least(a.export_share, b.export_share)) AS similarity
    FROM export_shares a JOIN export_shares b USING (year, cmd_code) WHERE a.exporter < b.exporter GROUP BY ALL
""")

_REPORTED_FLOWS_SQL = """
    SELECT year, reporter_iso, partner_iso, cmd_code, sum(if(flow_code = 'X', primary_value, 0)) AS sold,
           sum(if(flow_code = 'M', primary_value, 0)) AS bought
    FROM product_lines GROUP BY ALL
"""

INTRA_INDUSTRY_TRADE_SQL = build_query(
    """
    SELECT year, reporter_iso, partner_iso, sum(sold + bought) AS total_value,
           2 * sum(least(sold, bought)) AS matched_value, count(*) FILTER (sold > 0 AND bought > 0) AS two_way_products,
           matched_value / total_value AS intra_share
    FROM own_flows GROUP BY year, reporter_iso, partner_iso
    """,
    own_flows=_REPORTED_FLOWS_SQL,
)

TRADE_OPENNESS_SQL = build_query(
    """
    SELECT t.*, exports - imports AS balance, ny_gdp_mktp_cd AS gdp, sp_pop_totl AS population,
           if(gdp > 0, (exports + imports) / gdp, NULL) AS openness,
           if(population > 0, (exports + imports) / population, NULL) AS trade_per_head
    FROM (SELECT year, reporter_iso, sum(sold) AS exports, sum(bought) AS imports FROM own_flows GROUP BY ALL) t
    LEFT JOIN default_indicators i ON country_iso = reporter_iso AND i.year = t.year
    """,
    own_flows=_REPORTED_FLOWS_SQL,
)

REAL_TRADE_GROWTH_SQL = build_query(
    """
    SELECT *, real_value / previous_real_value AS growth_factor
    FROM deflated
    LEFT JOIN (SELECT year + 1 AS year, exporter, importer, cmd_code, real_value AS previous_real_value
               FROM deflated) USING (year, exporter, importer, cmd_code)
    """,
    deflated="""
        SELECT f.*, if(ny_gdp_mktp_kd > 0 AND ny_gdp_mktp_cd > 0, trade_value * ny_gdp_mktp_kd / ny_gdp_mktp_cd, NULL)
                        AS real_value
        FROM product_flows f LEFT JOIN default_indicators i ON country_iso = importer AND i.year = f.year
    """,
)

IMPORT_PRICE_INDEX_SQL = build_query(
    """
    SELECT year, importer, count(*) AS matched_flows, sum(value) / max(weighed) AS matched_share,
           sum(value) / sum(old_value) AS value_factor, product((price / old_price) ^ share) AS price_factor,
           value_factor / price_factor AS volume_factor
    FROM (SELECT *, (value / sum(value) OVER market + old_value / sum(old_value) OVER market) / 2 AS share
          FROM priced
          JOIN (SELECT year + 1 AS year, exporter, importer, cmd_code, value AS old_value, price AS old_price
                FROM priced) USING (year, exporter, importer, cmd_code)
          WHERE price / old_price BETWEEN 0.25 AND 4 WINDOW market AS (PARTITION BY year, importer))
    GROUP BY year, importer
    """,
    priced="""
        SELECT year, exporter, importer, cmd_code, sum(primary_value) AS value, value / sum(net_wgt) AS price,
               sum(sum(primary_value)) OVER (PARTITION BY year, importer) AS weighed
        FROM import_lines WHERE isfinite(net_wgt) AND net_wgt > 0 GROUP BY year, exporter, importer, cmd_code
    """,
)

GROWTH_MARGINS_SQL = build_query("""
    SELECT year, importer, exporter, count(*) FILTER (earlier IS NULL) AS new_products,
           count(*) FILTER (trade_value IS NULL) AS lost_products, count(trade_value * earlier) AS kept_products,
           coalesce(sum(trade_value) FILTER (earlier IS NULL), 0) AS new_value,
           coalesce(sum(trade_value) FILTER (earlier > 0), 0) AS kept_value,
           coalesce(sum(earlier) FILTER (trade_value IS NULL), 0) AS lost_value,
           coalesce(sum(earlier) FILTER (trade_value > 0), 0) AS kept_value_before
    FROM (SELECT * FROM product_flows
          FULL JOIN (SELECT year + 1 AS year, exporter, importer, cmd_code, trade_value AS earlier
                     FROM product_flows) USING (year, exporter, importer, cmd_code))
    SEMI JOIN (SELECT year, importer FROM pair_flows INTERSECT SELECT year + 1, importer FROM pair_flows)
      USING (year, importer)
    GROUP BY ALL
""")

TRADE_SPELLS_SQL = build_query("""
    SELECT *, NOT EXISTS (SELECT 1 FROM pair_flows p WHERE p.importer = s.importer AND p.year = last_year + 1)
                  AS is_censored
    FROM (SELECT exporter, importer, cmd_code, min(year) AS first_year, max(year) AS last_year,
                 max(year) - min(year) + 1 AS spell_years, sum(trade_value) AS trade_value
          FROM (SELECT *, year - rank() OVER (PARTITION BY exporter, importer, cmd_code ORDER BY year) AS run
                FROM product_flows)
          GROUP BY exporter, importer, cmd_code, run) s
""")

COUNTRY_REMOTENESS_SQL = build_query("""
    SELECT year, origin AS country, count(*) AS partner_count,
           sum(distw_harmonic * ny_gdp_mktp_cd) / sum(ny_gdp_mktp_cd) AS remoteness
    FROM directed_gravity JOIN default_indicators ON country_iso = destination
    WHERE origin <> destination AND distw_harmonic > 0 AND ny_gdp_mktp_cd > 0 AND year BETWEEN 1000 AND 9999
    GROUP BY ALL
""")

TRADE_BY_DISTANCE_SQL = build_query("""
    SELECT *, trade_value / sum(trade_value) OVER (PARTITION BY year) AS share
    FROM (SELECT year, if(distw_harmonic >= 0, floor(distw_harmonic / 1000) * 1000, -1)::BIGINT AS band_km,
                 count(*) AS pair_count, sum(trade_value) AS trade_value,
                 sum(if(contig = 1, trade_value, 0)) AS contig_value,
                 sum(if(comlang_off = 1, trade_value, 0)) AS comlang_value
          FROM pair_flows LEFT JOIN directed_gravity ON origin = exporter AND destination = importer GROUP BY ALL)
""")

CONSTANT_MARKET_SHARES_SQL = build_query("""
    SELECT year, exporter, sum(before) AS value_before, sum(before * of_world) AS at_world_growth,
        coalesce(sum(before * of_product), 0) AS at_product_growth,
        coalesce(sum(before * of_market), 0) AS at_market_growth,
        sum(if(of_market IS NULL, now, 0)) AS new_market_value, sum(now) AS trade_value
    FROM (
        SELECT *, sum(now) OVER world / sum(before) OVER world AS of_world,
            sum(now) OVER product / nullif(sum(before) OVER product, 0) AS of_product,
            sum(now) OVER market / nullif(sum(before) OVER market, 0) AS of_market
        FROM (
            SELECT year, exporter, importer, cmd_code, 0 AS before, trade_value AS now FROM product_flows
            UNION ALL SELECT try_cast(year + 1::BIGINT AS INT), exporter, importer, cmd_code, trade_value, 0
            FROM product_flows
        ) SEMI JOIN (
            SELECT year, importer FROM product_flows INTERSECT SELECT year + 1::BIGINT, importer FROM product_flows
        ) USING (year, importer)
        WINDOW world AS (PARTITION BY year), product AS (PARTITION BY year, cmd_code),
            market AS (PARTITION BY year, cmd_code, importer)
    )
    GROUP BY year, exporter
""")

PRODUCT_RELATEDNESS_SQL = build_query("""
    SELECT * FROM (
        WITH specialities AS (
            SELECT year, exporter, cmd_code FROM product_flows GROUP BY year, exporter, cmd_code
            QUALIFY sum(trade_value) / sum(sum(trade_value)) OVER (PARTITION BY year, exporter) >= (1 - 1e-12)
                * sum(sum(trade_value)) OVER (PARTITION BY year, cmd_code)
                / sum(sum(trade_value)) OVER (PARTITION BY year)
        ), counted AS (
            SELECT *, count(*) OVER (PARTITION BY year, cmd_code) AS specialists FROM specialities
        ), proximities AS (
            SELECT year, a.cmd_code, b.cmd_code AS other, sum(1 / greatest(a.specialists, b.specialists)) AS proximity
            FROM counted a JOIN counted b USING (year, exporter) WHERE a.cmd_code <> b.cmd_code GROUP BY ALL
        ), near AS (
            SELECT p.year, exporter, p.cmd_code, sum(proximity) AS own
            FROM proximities p JOIN specialities s ON s.year = p.year AND s.cmd_code = other GROUP BY ALL
        )
        SELECT year, exporter, cmd_code, specialists IS NOT NULL AS is_specialised, coalesce(own, 0) / total AS density
        FROM (SELECT DISTINCT year, exporter FROM product_flows)
        JOIN (SELECT DISTINCT year, cmd_code FROM product_flows) USING (year)
        LEFT JOIN counted USING (year, exporter, cmd_code)
        LEFT JOIN near USING (year, exporter, cmd_code)
        LEFT JOIN (SELECT year, cmd_code, sum(proximity) AS total FROM proximities GROUP BY ALL) USING (year, cmd_code)
    )
""")
