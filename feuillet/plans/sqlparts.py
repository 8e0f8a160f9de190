"""SQL fragments (DuckDB dialect) used to state what the jobs compute.

The reference queries beside each job are built from these pieces and run on
DuckDB over the same tables, as an independent check of the Spark plans.
They are test material, not part of any job.
"""

from __future__ import annotations

# Unicode white space, in RE2 syntax (same set as the Spark expressions).
WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
STRIP = WS + r"\x{1C}-\x{1F}"
FORBIDDEN = r'<>:"/\\|?*\x{00}-\x{1F}'
DAYS = "['Lundi','Mardi','Mercredi','Jeudi','Vendredi','Samedi','Dimanche']"


def strip(e: str) -> str:
    return f"regexp_replace({e}, '^[{STRIP}]+|[{STRIP}]+$', '', 'g')"


def norm(e: str) -> str:
    return f"upper(regexp_replace({strip(e)}, '[{WS}]+', ' ', 'g'))"


def token(e: str, n: int) -> str:
    s = f"coalesce({e}, '')"
    s = f"regexp_replace({s}, '[{FORBIDDEN}]', '', 'g')"
    s = f"regexp_replace({s}, '[{WS}]+', '_', 'g')"
    s = f"regexp_replace({s}, '_+', '_', 'g')"
    s = f"regexp_replace({s}, '^_+|_+$', '', 'g')"
    s = f"(CASE WHEN length({s}) > {n} THEN regexp_replace(substring({s}, 1, {n}), '_+$', '', 'g') ELSE {s} END)"
    return f"(CASE WHEN {s} = '' THEN 'x' ELSE {s} END)"


def percent(a: str, b: str) -> str:
    return (f"(CASE WHEN ({b}) > 0 THEN CAST(CAST(((20000 * CAST({a} AS BIGINT) + CAST({b} AS BIGINT))"
            f" // (2 * CAST({b} AS BIGINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END)")


def weekday(d: str) -> str:
    return f"{DAYS}[isodow({d})]"


def presence(m: str) -> str:
    u = f"upper({strip(m)})"
    return f"(CASE WHEN {u} IN ('O', 'OUI') THEN TRUE WHEN {u} IN ('N', 'NON') THEN FALSE END)"


def display(prenom: str, nom: str) -> str:
    return strip(f"coalesce({prenom}, '') || ' ' || coalesce({nom}, '')")


def runs_cte(first: str, last: str) -> str:
    return (f"runs AS (SELECT CAST(t.d AS DATE) AS date_jour, s.session, s.rang, "
            f"{weekday('CAST(t.d AS DATE)')} AS weekday "
            f"FROM range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d), "
            f"(VALUES ('matin', 0), ('apres-midi', 1)) AS s(session, rang))")


SLOTS = """slots AS (SELECT r.date_jour, r.session, p.id AS planning_id, p.cours_id, c.enseignant_id,
       p.heure_debut, p.heure_fin
  FROM runs r JOIN planning p ON p.jour_semaine = r.weekday
  JOIN cours c ON c.id = p.cours_id AND c.session = r.session
  WHERE c.enseignant_id IN (SELECT id FROM enseignant))"""

SHEETS = """sheets AS (SELECT date_jour, session, cours_id, enseignant_id, planning_id, heure_debut,
       heure_fin, nb_slots FROM (
  SELECT *, row_number() OVER (PARTITION BY date_jour, session, cours_id
                               ORDER BY heure_debut DESC, planning_id DESC) AS rn,
         count(*) OVER (PARTITION BY date_jour, session, cours_id) AS nb_slots FROM slots) WHERE rn = 1)"""

ROSTERS = """rosters AS (SELECT i.cours_id, e.numero_et, e.nom, e.prenom, e.filiere, e.niveau,
       i.date_inscription FROM inscription i JOIN etudiant e ON i.id_etudiant = e.numero_et),
uroster AS (SELECT DISTINCT ON (cours_id, numero_et) * FROM rosters
  ORDER BY cours_id, numero_et, nom, prenom, filiere, niveau, date_inscription),
sizes AS (SELECT cours_id, count(DISTINCT numero_et) AS nb_lignes FROM rosters GROUP BY cours_id)"""

NAMES = f"""names AS (SELECT c.id AS cours_id, {token('c.intitule', 70)} || '_' || {token('e.nom', 35)}
    || '_' || {token('e.prenom', 35)} || '_cours' || CAST(c.id AS VARCHAR) || '.xlsx' AS file_name
  FROM cours c JOIN enseignant e ON e.id = c.enseignant_id)"""

EXPECTED = """expected AS (SELECT s.*, z.nb_lignes, n.file_name FROM sheets s
  JOIN sizes z USING (cours_id) JOIN names n USING (cours_id))"""


def manifest_ctes(first: str, last: str) -> str:
    return ",\n".join([runs_cte(first, last), SLOTS, SHEETS, ROSTERS, NAMES, EXPECTED])


def facts_ctes(lines: str = "emargement_raw", pick: str = "max", suffix: str = "",
               with_rosters: bool = True) -> str:
    """CTEs ending in ``facts<suffix>``: student facts from each sheet's latest (or, with
    ``pick='min'``, first) ingestion of the rows of ``lines``."""
    x = suffix
    head = f"{ROSTERS},\n" if with_rosters else ""
    return f"""{head}chosen{x} AS (SELECT b.* FROM {lines} b JOIN (SELECT date_jour, session, cours_id,
    {pick}(ingested_at) AS at FROM {lines} GROUP BY ALL) l USING (date_jour, session, cours_id)
  WHERE b.ingested_at = l.at),
byname{x} AS (SELECT cours_id, {norm('nom')} AS n1, {norm('prenom')} AS n2,
    CASE WHEN count(DISTINCT numero_et) = 1 THEN min(numero_et) END AS numero_et
  FROM uroster GROUP BY ALL),
resolved{x} AS (SELECT l.*, CASE WHEN coalesce(upper({strip('l.numero_et_raw')}), '') <> ''
      THEN r1.numero_et ELSE r2.numero_et END AS who
  FROM chosen{x} l
  LEFT JOIN (SELECT DISTINCT cours_id, numero_et FROM uroster) r1
    ON r1.cours_id = l.cours_id AND r1.numero_et = upper({strip('l.numero_et_raw')})
  LEFT JOIN byname{x} r2 ON r2.cours_id = l.cours_id AND r2.n1 = {norm('l.etudiant_nom')}
    AND r2.n2 = {norm('l.etudiant_prenom')}),
marks{x} AS (SELECT date_jour, session, cours_id, who AS numero_et, {presence('present')} AS present
  FROM (SELECT *, row_number() OVER (PARTITION BY date_jour, session, cours_id, who
                                     ORDER BY sheet_row DESC, id DESC) AS rn
        FROM resolved{x} WHERE who IS NOT NULL) WHERE rn = 1),
facts{x} AS (SELECT u.numero_et, s.date_jour, s.session, s.cours_id, m.present, u.filiere, u.niveau
  FROM (SELECT DISTINCT date_jour, session, cours_id FROM chosen{x}) s
  JOIN uroster u ON u.cours_id = s.cours_id
  LEFT JOIN marks{x} m ON m.date_jour = s.date_jour AND m.session = s.session
    AND m.cours_id = s.cours_id AND m.numero_et = u.numero_et)"""


def streak_ctes(seuil: int) -> str:
    """CTE ``alerts`` from ``facts``: days whose highest consecutive-absence count >= seuil."""
    return f"""known AS (SELECT numero_et, date_jour, CASE session WHEN 'matin' THEN 0 ELSE 1 END AS rk,
    cours_id, present FROM facts WHERE present IS NOT NULL),
streaks AS (SELECT *, sum(CAST(present AS INT)) OVER (PARTITION BY numero_et
    ORDER BY date_jour, rk, cours_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st FROM known),
counted AS (SELECT *, sum(CAST(NOT present AS INT)) OVER (PARTITION BY numero_et, st
    ORDER BY date_jour, rk, cours_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt FROM streaks),
alerts AS (SELECT numero_et, date_jour, CAST(max(cnt) AS INT) AS nb_absences_consecutives,
    CAST({seuil} AS INT) AS seuil FROM counted GROUP BY numero_et, date_jour HAVING max(cnt) >= {seuil})"""
