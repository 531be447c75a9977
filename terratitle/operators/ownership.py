"""Ownership rights on mineral tracts, attached to parcels, and county densities."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terratitle.functions import sql_fragments as sq
from terratitle.functions.geography import county_rows
from terratitle.functions.lookups import owner_type
from terratitle.functions.text import clean_county, clean_state, owner_key, text_is
from terratitle.operators.parcels import effective_acreage
from terratitle.policies import MINERAL_AND_WI, DonorRule

DEFAULT_TRACT_FACTOR = "0.75"


def tract_factor(tract_parcels: DataFrame) -> DataFrame:
    """Per clean state and county: 1 / mean parcels per completed tract name (5 dp)."""
    groups = (
        tract_parcels.where(text_is("tract_status", "Complete"))
        .groupBy(
            clean_state("tract_state").alias("state"),
            clean_county("tract_county").alias("county"),
            F.trim("tract_name").alias("_name"),
        )
        .agg(F.count("parcel_id").alias("_parcels"))
    )
    per_county = groups.groupBy("state", "county").agg(
        F.count(F.lit(1)).alias("tract_names"), F.sum("_parcels").alias("_total")
    )
    mean = F.round(F.col("_total").cast("decimal(20,0)") / F.col("tract_names").cast("decimal(20,0)"), 5).cast(
        "decimal(14,5)"
    )
    return per_county.select("state", "county", "tract_names", mean.alias("mean_parcels")).select(
        "state",
        "county",
        "tract_names",
        "mean_parcels",
        F.when(F.col("mean_parcels") != 0, F.round(F.lit(1).cast("decimal(1,0)") / F.col("mean_parcels"), 5))
        .cast("decimal(10,5)")
        .alias("factor"),
    )


def tract_links(tract_parcels: DataFrame, parcels: DataFrame) -> DataFrame:
    """The parcels of each tract whose name does not end in "apportionment", each pair once per parcel record."""
    links = tract_parcels.where(
        F.col("parcel_id").isNotNull() & ~F.lower(F.rtrim("tract_name")).endswith("apportionment")
    ).select("tract_id", "parcel_id").distinct()
    return links.join(
        parcels.select(
            "parcel_id",
            "parcel_link",
            clean_state("state").alias("state"),
            clean_county("county").alias("county"),
            effective_acreage(parcels).alias("_acres"),
        ),
        "parcel_id",
    )


def ownership_by_parcel(rights: DataFrame, tract_parcels: DataFrame, parcels: DataFrame) -> DataFrame:
    """Every right with owner type and interest, on each parcel of its tract with net acreage.

    Only unit-formation rights attach, and only through tracts whose name does
    not end in "apportionment".  Rights that cannot attach keep one row with
    NULL parcel columns.  They take a separate branch instead of a NULL join
    key, so a large unattached share never piles into one shuffle partition.
    """
    attach = tract_links(tract_parcels, parcels)
    base = rights.select(
        "right_id",
        "tract_id",
        owner_type("record_type").alias("owner_type"),
        "owner_name",
        "owner_name_text",
        F.round("interest", 8).cast("decimal(18,8)").alias("interest"),
        F.coalesce(F.col("unit_formation"), F.lit(False)).alias("_uf"),
    )
    joined = base.where("_uf").join(attach, "tract_id", "left")
    alone = base.where(~F.col("_uf")).select(
        "*",
        F.lit(None).cast("bigint").alias("parcel_id"),
        F.lit(None).cast("string").alias("parcel_link"),
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("county"),
        F.lit(None).cast("decimal(18,6)").alias("_acres"),
    )
    rows = joined.unionByName(alone)
    return rows.select(
        "right_id", "tract_id", "owner_type", "owner_name", "owner_name_text", "interest",
        "parcel_id", "parcel_link", "state", "county",
        F.round(F.col("interest") * F.col("_acres"), 8).cast("decimal(28,8)").alias("net_acres"),
    )


def density_types_filter(kind: str) -> F.Column:
    """Owner types a review counts: 'other' = all but Mineral and WI; 'mineral_wi' = those two."""
    if kind == "other":
        return F.col("owner_type").isNotNull() & ~F.col("owner_type").isin(*MINERAL_AND_WI)
    if kind == "mineral_wi":
        return F.col("owner_type").isin(*MINERAL_AND_WI)
    if kind == "all":
        return F.lit(True)
    raise ValueError(f"unknown owner type set {kind!r}")


def ownership_density(rights: DataFrame, tract_parcels: DataFrame, parcels: DataFrame,
                      types: Mapping[str, str]) -> DataFrame:
    """Per policy, state and county: rights per parcel and that figure scaled by the tract factor.

    ``types`` names the owner types that each policy counts.  Rights are first counted
    per tract, for all policies at once: the table is read a single time, and a tract
    with a large share of all rights meets its parcels as one row.
    """
    counted = {p: density_types_filter(kind) for p, kind in types.items()}
    per_tract = (
        rights.where(F.col("unit_formation") & F.col("owner_name_text").isNotNull())
        .select("tract_id", owner_type("record_type").alias("owner_type"), "owner_name")
        .groupBy("tract_id")
        .agg(
            *[F.count(F.when(c, F.lit(1))).alias(f"_rows_{p}") for p, c in counted.items()],
            *[F.count(F.when(c, F.col("owner_name"))).alias(f"_named_{p}") for p, c in counted.items()],
        )
    )
    per_parcel = (
        tract_links(tract_parcels, parcels.where(F.col("parcel_link").isNotNull()))
        .join(per_tract, "tract_id")
        .groupBy("state", "county", "parcel_link")
        .agg(*[F.sum(f"_{figure}_{p}").alias(f"_{figure}_{p}") for p in types for figure in ("rows", "named")])
    )
    per_policy = [
        F.struct(
            F.lit(p).alias("policy"),
            F.sum(f"_named_{p}").alias("rights_count"),
            F.count(F.when(F.col(f"_rows_{p}") > 0, F.lit(1))).alias("parcel_count"),
        )
        for p in types
    ]
    counts = (
        per_parcel.groupBy("state", "county")
        .agg(F.array(*per_policy).alias("_policies"))
        .select("state", "county", F.inline("_policies"))
        .where(F.col("parcel_count") > 0)
    )
    factors = tract_factor(tract_parcels)
    # A group without state or county has no factor of its own.
    f = factors.where(F.col("state").isNotNull() & F.col("county").isNotNull()).select(
        F.col("state").alias("_fs"), F.col("county").alias("_fc"), F.col("factor").alias("_f")
    )
    joined = counts.join(
        f, F.col("state").eqNullSafe(F.col("_fs")) & F.col("county").eqNullSafe(F.col("_fc")), "left"
    )
    ratio = F.col("rights_count").cast("decimal(20,0)") / F.col("parcel_count").cast("decimal(20,0)")
    factor = F.coalesce(F.col("_f"), F.lit(DEFAULT_TRACT_FACTOR).cast("decimal(10,5)")).cast("decimal(10,5)")
    return joined.select(
        "policy",
        "state",
        "county",
        "rights_count",
        "parcel_count",
        F.round(ratio, 5).cast("decimal(18,5)").alias("avg_rights_per_parcel"),
        factor.alias("mt_factor"),
        F.round(
            factor * F.col("rights_count").cast("decimal(20,0)") / F.col("parcel_count").cast("decimal(20,0)"), 5
        ).cast("decimal(18,5)").alias("adjusted_rights_per_parcel"),
    )


DENSITY_FIGURES = ("avg_rights_per_parcel", "mt_factor", "adjusted_rights_per_parcel")


def impute_from_donor(rows: DataFrame, group_cols: list[str], rule: DonorRule,
                      figures: tuple[str, ...] = DENSITY_FIGURES, source: DataFrame | None = None) -> DataFrame:
    """Fill the recipient county's NULL figures from the donor county of the same groups.

    The donor's figures are looked up in ``source``, by default in ``rows`` themselves.

    One donor row per group (the donor's figures repeat on its rows, so any
    row carries them; the smallest values are taken for determinism).  The
    donor side is a left join to at most one row per group: rows never multiply.
    ``group_cols`` must be low-cardinality tags (policy, category, state).
    """
    donor = (
        (rows if source is None else source)
        .where((F.col("state") == F.lit(rule.state)) & (F.col("county") == F.lit(rule.donor)))
        .groupBy(*group_cols)
        .agg(*[F.min(c).alias(f"_donor_{c}") for c in figures])
    )
    recipient = (F.col("state") == F.lit(rule.state)) & (F.col("county") == F.lit(rule.recipient))
    # One donor row per group value (policy or category tag): bounded by construction.
    joined = rows.join(F.broadcast(donor), group_cols, "left")
    borrowed = F.lit(False)
    out = joined
    for c in figures:
        take = recipient & F.col(c).isNull() & F.col(f"_donor_{c}").isNotNull()
        borrowed = borrowed | take
    out = out.withColumn("imputed", F.coalesce(borrowed, F.lit(False)))
    for c in figures:
        out = out.withColumn(c, F.when(recipient & F.col(c).isNull(), F.col(f"_donor_{c}")).otherwise(F.col(c)))
    return out.drop(*[f"_donor_{c}" for c in figures])


def unit_ownership(rights: DataFrame, tract_parcels: DataFrame, parcels: DataFrame, unit_parcels: DataFrame) -> DataFrame:
    """Per drilling unit and mineral owner: net acres inside the unit, how much is leased, and the owner's share.

    A parcel's acres count by the part of it that lies in the unit.  Each owner's acres are
    first summed per parcel of a tract, and their rights counted per tract, as all of a
    tract's rights cover the same parcels.  So units multiply these sums, not the rights.
    """
    owned = rights.where(
        F.col("unit_formation") & (owner_type("record_type") == F.lit("Mineral")) & F.col("owner_name_text").isNotNull() & F.col("interest").isNotNull()
    ).select("right_id", "tract_id", owner_key("owner_name_text").alias("owner_key"), F.round("interest", 8).alias("interest"), "wi_status")
    # Net acres are rounded right by right, so equal interests are counted before they meet the parcels.
    interests = owned.groupBy("tract_id", "owner_key", "interest").agg(
        F.count(F.lit(1)).alias("times"), F.count(F.when(text_is("wi_status", "Leased"), F.lit(1))).alias("leased_times")
    )
    links = tract_links(tract_parcels, parcels).where(F.col("parcel_link").isNotNull() & F.col("_acres").isNotNull())
    acres = F.round(F.col("interest") * F.col("_acres"), 8).cast("decimal(18,8)")
    per_parcel = interests.join(links.select("tract_id", "parcel_link", "_acres"), "tract_id").groupBy("tract_id", "owner_key", "parcel_link").agg(
        *[F.sum(acres * F.col(n).cast("decimal(10,0)")).cast("double").alias(c) for n, c in (("times", "acres"), ("leased_times", "leased"))]
    )
    parts = (
        unit_parcels.where(F.col("percent_in_unit").isNotNull() & F.col("parcel_link").isNotNull())
        .select("unit_uid", "parcel_link", "percent_in_unit").distinct()
        .groupBy("unit_uid", "parcel_link").agg(F.sum("percent_in_unit").alias("part"))
    )
    per_tract = per_parcel.join(parts, "parcel_link").groupBy("unit_uid", "owner_key", "tract_id").agg(
        F.sum(F.col("acres") * F.col("part")).alias("net_acres"),
        F.sum(F.col("leased") * F.col("part")).alias("leased_acres"),
        F.collect_set("parcel_link").alias("links"),
    )
    counted = owned.groupBy("tract_id", "owner_key").agg(F.countDistinct("right_id").alias("rights"))
    deck = per_tract.join(counted, ["tract_id", "owner_key"]).groupBy("unit_uid", "owner_key").agg(
        F.sum("rights").alias("rights"),
        F.size(F.array_distinct(F.flatten(F.collect_list("links")))).cast("bigint").alias("parcels"),
        F.sum("net_acres").alias("net_acres"),
        F.sum("leased_acres").alias("leased_acres"),
    )
    units = deck.groupBy("unit_uid").agg(F.sum("net_acres").alias("_whole"))
    share = F.when(F.col("_whole") != 0, F.col("net_acres") / F.col("_whole"))
    return deck.join(units, "unit_uid").select(*deck.columns, share.alias("unit_share"))


def owner_name_variants(rights: DataFrame) -> DataFrame:
    """Owner keys written in two or more raw spellings."""
    rows = rights.where(F.col("owner_name_text").isNotNull())
    return (
        rows.groupBy(owner_key("owner_name_text").alias("owner_key"))
        .agg(
            F.countDistinct("owner_name_text").alias("spellings"),
            F.count(F.lit(1)).alias("rights"),
            F.countDistinct("tract_id").alias("tracts"),
        )
        .where(F.col("spellings") >= 2)
    )


def owner_concentration(ownership: DataFrame, top: int = 10) -> DataFrame:
    """Per state and county, the ``top`` owners by summed net acreage."""
    rows = ownership.where(
        F.col("county").isNotNull() & F.col("net_acres").isNotNull() & F.col("owner_name_text").isNotNull()
    )
    per_owner = rows.groupBy("state", "county", owner_key("owner_name_text").alias("owner_key")).agg(
        F.sum("net_acres").cast("decimal(38,8)").alias("net_acres"), F.countDistinct("right_id").alias("rights")
    )
    w = Window.partitionBy("state", "county").orderBy(F.col("net_acres").desc(), F.col("owner_key").asc())
    return (
        per_owner.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("state", "county", "rank", "owner_key", "net_acres", "rights")
    )


def busiest_tracts(rights: DataFrame, tract_parcels: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` tracts by ownership rights, with owners and parcels."""
    # Rank by plain counts first: owners and parcels are then counted for ``top`` tracts alone.
    per_tract = rights.groupBy("tract_id").agg(F.count(F.lit(1)).alias("rights"))
    ranked = per_tract.orderBy(F.col("rights").desc(), F.col("tract_id").asc()).limit(top)
    chosen = F.broadcast(ranked.select(F.col("tract_id").alias("_chosen")))
    of_chosen = lambda df: df.join(chosen, F.col("tract_id").eqNullSafe(F.col("_chosen")), "left_semi")
    owners = of_chosen(rights).groupBy("tract_id").agg(F.countDistinct(F.upper(F.trim("owner_name_text"))).alias("owners"))
    tracts = of_chosen(tract_parcels).groupBy("tract_id").agg(
        F.min("tract_name").alias("tract_name"), F.countDistinct("parcel_id").alias("parcels")
    )
    owned = ranked.join(owners.withColumnRenamed("tract_id", "_tract"), F.col("tract_id").eqNullSafe(F.col("_tract"))).drop("_tract")
    out = owned.join(tracts, "tract_id", "left")
    w = Window.orderBy(F.col("rights").desc(), F.col("tract_id").asc())
    return out.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "tract_id",
        "tract_name",
        "rights",
        "owners",
        F.coalesce("parcels", F.lit(0)).cast("bigint").alias("parcels"),
    )


def suspense_rights_by_tract(rights: DataFrame) -> DataFrame:
    """Per tract: rights recommended for pay suspense, owners, latest creation, commented."""
    rows = rights.where(F.col("suspense_recommended") == F.lit(True))
    return rows.groupBy("tract_id").agg(
        F.count(F.lit(1)).alias("suspended_rights"),
        F.countDistinct(owner_key("owner_name_text")).alias("owners"),
        F.max("created_at").alias("latest_created_at"),
        F.count(F.when(F.col("comments").rlike(r"\S"), F.lit(1))).alias("with_comments"),
    )


def rights_monthly_by_type(rights: DataFrame) -> DataFrame:
    """Rights created per month and owner type, with tracts and creators involved."""
    return rights.groupBy(
        F.trunc(F.to_date("created_at"), "month").alias("month"), owner_type("record_type").alias("owner_type")
    ).agg(
        F.count(F.lit(1)).alias("rights"),
        F.countDistinct("tract_id").alias("tracts"),
        F.countDistinct("created_by").alias("creators"),
    )


def first_incomplete_tract(tract_parcels: DataFrame) -> DataFrame:
    """Per parcel link: the lowest-id unfinished, non-apportionment tract and open tract count."""
    rows = tract_parcels.where(
        F.col("parcel_link_text").isNotNull()
        & F.col("tract_status").isNotNull()
        & ~text_is("tract_status", "Complete")
        & ~F.lower("tract_name").contains("apportionment")
    )
    return rows.groupBy(F.col("parcel_link_text").alias("parcel_link")).agg(
        F.min(F.struct("tract_id", "tract_name", "tract_status")).alias("_t"),
        F.countDistinct("tract_id").alias("open_tracts"),
    ).select("parcel_link", "_t.tract_id", "_t.tract_name", "_t.tract_status", "open_tracts")


# The same results in plain SQL (DuckDB, over the raw tables) of the ownership queries.

TRACT_FACTOR_SQL = f"""
WITH g AS (
    SELECT {sq.clean_state('tract_state')} AS state, {sq.clean_county('tract_county')} AS county,
           trim(tract_name) AS n, count(parcel_id) AS c
    FROM tract_parcels WHERE lower(trim(tract_status)) = 'complete' GROUP BY 1, 2, 3
),
c AS (SELECT state, county, count(*) AS tract_names, sum(c) AS total FROM g GROUP BY 1, 2)
SELECT state, county, tract_names, round(total / tract_names, 5) AS mean_parcels,
       CASE WHEN round(total / tract_names, 5) <> 0 THEN round(1 / round(total / tract_names, 5), 5) END AS factor
FROM c
"""

OWNERSHIP_BY_PARCEL_SQL = f"""
WITH tp AS (
    SELECT DISTINCT tract_id, parcel_id FROM tract_parcels
    WHERE parcel_id IS NOT NULL AND lower(rtrim(tract_name)) NOT LIKE '%apportionment'
),
att AS (
    SELECT tp.tract_id, p.parcel_id, p.parcel_link, {sq.clean_state('p.state')} AS state,
           {sq.clean_county('p.county')} AS county, coalesce(p.post_drilling_acreage, p.gross_acreage) AS acres
    FROM tp JOIN parcels p USING (parcel_id)
),
r AS (
    SELECT right_id, tract_id, {sq.owner_type('record_type')} AS owner_type, owner_name, owner_name_text,
           round(interest, 8) AS interest, coalesce(unit_formation, false) AS uf
    FROM rights
)
SELECT r.right_id, r.tract_id, r.owner_type, r.owner_name, r.owner_name_text, r.interest,
       a.parcel_id, a.parcel_link, a.state, a.county, round(r.interest * a.acres, 8) AS net_acres
FROM r LEFT JOIN att a ON a.tract_id = r.tract_id AND r.uf
"""

DENSITY_TYPES_SQL = {
    "til": "owner_type IS NOT NULL AND owner_type NOT IN ('Mineral', 'WI')",
    "wbco": "owner_type IN ('Mineral', 'WI')",
}


def ownership_density_sql() -> str:
    parts = []
    for policy, types in DENSITY_TYPES_SQL.items():
        parts.append(f"""
SELECT '{policy}' AS policy, x.state, x.county, x.rc AS rights_count, x.pc AS parcel_count,
       round(x.rc / x.pc, 5) AS avg_rights_per_parcel, coalesce(f.factor, 0.75) AS mt_factor,
       round(coalesce(f.factor, 0.75) * x.rc / x.pc, 5) AS adjusted_rights_per_parcel
FROM (
    SELECT state, county, count(owner_name) AS rc, count(DISTINCT parcel_link) AS pc
    FROM ({OWNERSHIP_BY_PARCEL_SQL})
    WHERE {types} AND parcel_link IS NOT NULL AND owner_name_text IS NOT NULL
    GROUP BY 1, 2
) x
LEFT JOIN ({TRACT_FACTOR_SQL}) f ON f.state = x.state AND f.county = x.county""")
    return " UNION ALL ".join(parts)


def donor_county_imputation_sql(rule: DonorRule = DonorRule()) -> str:
    recipient = f"b.state = '{rule.state}' AND b.county = '{rule.recipient}'"
    cols = ", ".join(
        f"CASE WHEN {recipient} THEN coalesce(b.{c}, d.{c}) ELSE b.{c} END AS {c}" for c in DENSITY_FIGURES
    )
    borrowed = " OR ".join(f"(b.{c} IS NULL AND d.{c} IS NOT NULL)" for c in DENSITY_FIGURES)
    return f"""
WITH dens AS ({ownership_density_sql()}),
c(state, county) AS (VALUES {", ".join(f"('{s}', '{n}')" for s, n in county_rows())}),
p(policy) AS (VALUES ('til'), ('wbco')),
b AS (
    SELECT p.policy, c.state, c.county, {", ".join(f"dens.{x}" for x in DENSITY_FIGURES)}
    FROM p CROSS JOIN c
    LEFT JOIN dens ON dens.policy = p.policy AND dens.state = c.state AND dens.county = c.county
),
d AS (SELECT * FROM b WHERE state = '{rule.state}' AND county = '{rule.donor}')
SELECT b.policy, b.state, b.county, {cols}, coalesce({recipient} AND ({borrowed}), false) AS imputed
FROM b LEFT JOIN d ON d.policy = b.policy
"""


UNIT_OWNERSHIP_SQL = f"""
WITH o AS (
    SELECT b.*, {sq.owner_key('b.owner_name_text')} AS owner_key, lower(trim(r.wi_status)) = 'leased' AS leased
    FROM ({OWNERSHIP_BY_PARCEL_SQL}) b JOIN (SELECT DISTINCT right_id, wi_status FROM rights) r USING (right_id)
    WHERE owner_type = 'Mineral' AND parcel_link IS NOT NULL AND b.owner_name_text IS NOT NULL AND net_acres IS NOT NULL
),
p AS (
    SELECT unit_uid, parcel_link, sum(percent_in_unit) AS part
    FROM (SELECT DISTINCT unit_uid, parcel_link, percent_in_unit FROM unit_parcels WHERE percent_in_unit IS NOT NULL) GROUP BY 1, 2
),
g AS (
    SELECT unit_uid, owner_key, count(DISTINCT right_id) AS rights, count(DISTINCT parcel_link) AS parcels,
           sum(net_acres::DOUBLE * part) AS net_acres, sum(CASE WHEN leased THEN net_acres::DOUBLE * part ELSE 0 END) AS leased_acres
    FROM o JOIN p USING (parcel_link) GROUP BY 1, 2
)
SELECT *, CASE WHEN sum(net_acres) OVER u <> 0 THEN net_acres / sum(net_acres) OVER u END AS unit_share
FROM g WINDOW u AS (PARTITION BY unit_uid)
"""

OWNER_NAME_VARIANTS_SQL = f"""
SELECT {sq.owner_key('owner_name_text')} AS owner_key, count(DISTINCT owner_name_text) AS spellings,
       count(*) AS rights, count(DISTINCT tract_id) AS tracts
FROM rights WHERE owner_name_text IS NOT NULL GROUP BY 1 HAVING count(DISTINCT owner_name_text) >= 2
"""

OWNER_CONCENTRATION_TOP10_SQL = f"""
WITH o AS (
    SELECT state, county, {sq.owner_key('owner_name_text')} AS owner_key, sum(net_acres) AS net_acres,
           count(DISTINCT right_id) AS rights
    FROM ({OWNERSHIP_BY_PARCEL_SQL})
    WHERE county IS NOT NULL AND net_acres IS NOT NULL AND owner_name_text IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT state, county, rank, owner_key, net_acres, rights FROM (
    SELECT *, (row_number() OVER (PARTITION BY state, county ORDER BY net_acres DESC, owner_key))::INTEGER AS rank
    FROM o
) WHERE rank <= 10
"""

BUSIEST_TRACTS_SQL = """
WITH r AS (
    SELECT tract_id, count(*) AS rights, count(DISTINCT upper(trim(owner_name_text))) AS owners
    FROM rights GROUP BY 1
),
k AS (SELECT *, (row_number() OVER (ORDER BY rights DESC, tract_id))::INTEGER AS rank FROM r)
SELECT k.rank, k.tract_id,
       (SELECT min(tract_name) FROM tract_parcels t WHERE t.tract_id = k.tract_id) AS tract_name,
       k.rights, k.owners,
       (SELECT count(DISTINCT parcel_id) FROM tract_parcels t WHERE t.tract_id = k.tract_id) AS parcels
FROM k WHERE k.rank <= 20
"""

SUSPENSE_RIGHTS_BY_TRACT_SQL = f"""
SELECT tract_id, count(*) AS suspended_rights, count(DISTINCT {sq.owner_key('owner_name_text')}) AS owners,
       max(created_at) AS latest_created_at,
       count(*) FILTER (WHERE comments IS NOT NULL AND regexp_matches(comments, '\\S')) AS with_comments
FROM rights WHERE suspense_recommended GROUP BY 1
"""

RIGHTS_MONTHLY_BY_TYPE_SQL = f"""
SELECT date_trunc('month', created_at)::DATE AS month, {sq.owner_type('record_type')} AS owner_type,
       count(*) AS rights, count(DISTINCT tract_id) AS tracts, count(DISTINCT created_by) AS creators
FROM rights GROUP BY 1, 2
"""

FIRST_INCOMPLETE_TRACT_SQL = """
WITH r AS (
    SELECT * FROM tract_parcels
    WHERE parcel_link_text IS NOT NULL AND tract_status IS NOT NULL AND lower(trim(tract_status)) <> 'complete'
      AND lower(tract_name) NOT LIKE '%apportionment%'
),
k AS (
    SELECT parcel_link_text, tract_id, tract_name, tract_status,
           row_number() OVER (PARTITION BY parcel_link_text
                              ORDER BY tract_id, tract_name NULLS FIRST, tract_status NULLS FIRST) AS rn
    FROM r
)
SELECT k.parcel_link_text AS parcel_link, k.tract_id, k.tract_name, k.tract_status,
       (SELECT count(DISTINCT tract_id) FROM r WHERE r.parcel_link_text = k.parcel_link_text) AS open_tracts
FROM k WHERE rn = 1
"""
