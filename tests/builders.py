"""Small hand-built extracts for tests (made-up rows, not real operations data)."""

from strata.sources import layouts


def make_rows(spark, ddl, rows):
    schema = layouts.schema(ddl)
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def usage_row(uid, date, name, model, cap, batch=1, op=8.0, down=2.0, **extra):
    from decimal import Decimal
    row = dict(equipment_usage_id=uid, date=date, site_name="Pit A", region="East", latitude="1.5",
               longitude="2.5", equipment_name=name, model=model, equipment_type="Excavator",
               manufacture="Acme", capacity=None if cap is None else Decimal(str(cap)), purchase_date="20200115",
               operating_hours=Decimal(str(op)) if op is not None else None,
               downtime_hours=Decimal(str(down)) if down is not None else None, batch_id=batch)
    row.update(extra)
    return row
