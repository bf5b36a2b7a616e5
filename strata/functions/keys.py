"""Natural keys of the warehouse.

Production and finance number their sites in the same range, so each system's key
carries a prefix. The equipment extract has no site id: its site key is an md5 over the
normalised name and region plus the coordinate text as delivered. ``concat_ws`` skips
NULL parts, as the source's key function does.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

PRODUCTION = "PRODUCTION"
TRANSACTION = "TRANSACTION"
EQUIPMENT = "EQUIPMENT"


def numbered_site_nk(system: str, site_id: Column | str) -> Column:
    """'PRODUCTION:1008' style key; NULL when the id is NULL."""
    if isinstance(site_id, str):
        return F.expr(f"concat('{system}:', trim(CAST(`{site_id}` AS string)))")
    return F.concat(F.lit(system + ":"), F.trim(site_id.cast("string")))


def hashed_site_nk(site_name: Column | str, region: Column | str, latitude_text: Column | str,
                   longitude_text: Column | str) -> Column:
    """'EQUIPMENT:' || md5 of lower(trim(name)) | lower(trim(region)) | lat text | long text.

    Given column names, it is built as one SQL expression (cheaper to plan).
    """
    if all(isinstance(c, str) for c in (site_name, region, latitude_text, longitude_text)):
        return F.expr(f"concat('{EQUIPMENT}:', md5(concat_ws('|', lower(trim(`{site_name}`)), "
                      f"lower(trim(`{region}`)), `{latitude_text}`, `{longitude_text}`)))")
    return F.concat(
        F.lit(EQUIPMENT + ":"),
        F.md5(F.concat_ws("|", F.lower(F.trim(site_name)), F.lower(F.trim(region)), latitude_text, longitude_text)),
    )


def equipment_nk(name: Column | str, model: Column | str) -> Column:
    """md5 of lower(trim(name)) | lower(trim(model)); case and spaces never split a unit."""
    if isinstance(name, str) and isinstance(model, str):
        return F.expr(f"md5(concat_ws('|', lower(trim(`{name}`)), lower(trim(`{model}`))))")
    return F.md5(F.concat_ws("|", F.lower(F.trim(name)), F.lower(F.trim(model))))


def valid_id(c: Column | str) -> Column:
    """Ids that can key a dimension: present and not negative."""
    if isinstance(c, str):
        return F.expr(f"`{c}` IS NOT NULL AND `{c}` >= 0")
    return c.isNotNull() & (c >= 0)
