"""Link tool calls of conversations with their results, order them, check and serialise them.

Calls and results are joined by conversation and call id. A call whose arguments refer to another
call's result (``{"$result": "<call id>"}`` as a top-level value) comes after it. Arguments are checked against the tool's
parameters, and call and result are written as canonical JSON: keys sorted, no spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.runtime import saved


# JSON kinds a parameter may ask for, with the start of the SQL type such a value has.
KINDS = {"string": "^STRING", "integer": "^BIGINT", "number": "^(BIGINT|DECIMAL|DOUBLE)", "boolean": "^BOOLEAN",
         "object": "^OBJECT", "array": "^ARRAY"}
CALL = ["conv_id", "call_id"]


def topological_steps(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """Number calls so that each comes after those it needs: ``conv_id``, ``call_id``, ``step`` from 0.

    ``needs`` has ``conv_id``, ``call_id`` and ``needed``. Every pass settles all calls whose needs are
    settled, so passes follow the longest chain. Calls on a cycle, or behind one, get a null step; a need that
    names no call is ignored.
    """
    known = calls.select(*CALL).distinct()
    open_needs = saved(needs.join(known, CALL, "left_semi")
                       .join(known.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left_semi").distinct(), "needs")
    settled = saved(known.join(open_needs, CALL, "left_anti").withColumn("step", F.lit(0)), "steps")
    while not open_needs.isEmpty():
        met = open_needs.join(settled.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left")
        ready = saved(met.groupBy(*CALL).agg(F.max("step").alias("step"), F.count_if(F.isnull("step")).alias("missing"))
                      .where("missing = 0").select(*CALL, (F.col("step") + 1).alias("step")), "steps")
        if ready.isEmpty():
            break
        settled = settled.union(ready)
        open_needs = saved(open_needs.join(ready, CALL, "left_anti"), "needs")
    return known.join(settled, CALL, "left")


def argument_errors(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """Per call with errors: ``conv_id``, ``call_id`` and a sorted list ``errors``.

    ``parameters`` has ``tool``, ``name``, ``kind`` (a key of ``KINDS``) and ``required``. A reference to another
    call's result fits any kind; a null value counts as missing.
    """
    kinds = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    given = calls.where("args is not null and schema_of_variant(args) like 'OBJECT%'")
    values = calls.sparkSession.sql(
        "select c.conv_id, c.call_id, c.tool, e.key as name, schema_of_variant(e.value) as type "
        "from {given} c, lateral variant_explode(c.args) e", given=given).where("type != 'VOID'")
    wanted = calls.select(*CALL, "tool").join(parameters, "tool")
    checked = wanted.join(values, [*CALL, "tool", "name"], "full")
    problem = (F.when(F.isnull("kind"), F.concat(F.lit("unknown "), "name"))
               .when(F.isnull("type") & F.col("required"), F.concat(F.lit("missing "), "name"))
               .when(F.col("type").isNotNull() & ~F.col("type").startswith("OBJECT<`$result`")
                     & ~F.col("type").startswith("OBJECT<$result") & ~F.rlike("type", F.element_at(kinds, F.col("kind"))),
                     F.concat(F.lit("not a "), "kind", F.lit(": "), "name")))
    return (checked.withColumn("problem", problem).where("problem is not null")
            .groupBy(*CALL).agg(F.sort_array(F.collect_set("problem")).alias("errors")))


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call, with its result, place in the order, errors and canonical JSON.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``tool`` and ``arguments`` (JSON text); ``results``
    has ``conv_id``, ``turn``, ``call_id`` and ``content``. Returns ``conv_id``, ``call_id``, ``turn``, ``step`` (a call comes
    after all calls of smaller steps), ``status`` (``ok``, ``no result``, ``invalid arguments`` or
    ``cycle``), ``errors`` and ``message``. Of calls or results repeated under one id the earliest counts, at the
    same turn the smallest text. Rows without conversation or call id cannot be linked and are left out;
    arguments that are no JSON object are an error. Conversations are never gathered in one task.
    """
    first = (calls.where("conv_id is not null and call_id is not null").groupBy(*CALL)
             .agg(F.min(F.struct("turn", "tool", "arguments")).alias("c")).select(*CALL, "c.*")
             .withColumn("args", F.try_parse_json("arguments")))
    first = first.withColumn("arguments", F.to_json("args"))
    answers = (results.where("conv_id is not null and call_id is not null").groupBy(*CALL)
               .agg(F.min(F.struct("turn", "content")).alias("r")).select(*CALL, "r.content", F.lit(True).alias("answered")))
    # The ids stand there as JSON strings, so quotes and backslashes in them are escaped.
    refs = F.regexp_extract_all("arguments", F.lit(r'\{"\$result":("[^"\\]*+(?:\\.[^"\\]*+)*+")\}'), 1)
    needs = (first.select(*CALL, F.explode(refs).alias("needed"))
             .withColumn("needed", F.variant_get(F.parse_json("needed"), "$", "string")))
    errors = argument_errors(first, parameters)
    known = parameters.select("tool").distinct().withColumn("known", F.lit(True))
    linked = (first.drop("args").join(answers, CALL, "left").join(topological_steps(first, needs), CALL, "left")
              .join(errors, CALL, "left").join(known, "tool", "left"))
    whole = F.array_compact(F.array(F.when(F.isnull("known"), F.lit("unknown tool")),
                                    F.when(~F.coalesce(F.col("arguments").startswith("{"), F.lit(False)), F.lit("arguments are no object"))))
    linked = linked.withColumn("errors", F.concat(whole, F.coalesce("errors", F.array().cast("array<string>"))))
    status = (F.when(F.isnull("step"), "cycle").when(F.size("errors") > 0, "invalid arguments")
              .when(F.isnull("answered"), "no result").otherwise("ok"))
    # Keys are given in sorted order; the parts are canonical already.
    quoted = {c: F.regexp_extract(F.to_json(F.struct(F.coalesce(c, F.lit("")).alias("x"))), r"(?s)^\{\"x\":(.*)\}$", 1)
              for c in ("call_id", "content", "tool")}
    message = F.concat(F.lit('{"arguments":'), F.coalesce("arguments", F.lit("null")), F.lit(',"id":'), quoted["call_id"],
                       F.lit(',"result":'), F.when(F.isnull("content"), "null").otherwise(quoted["content"]),
                       F.lit(',"tool":'), quoted["tool"], F.lit("}"))
    return linked.select(*CALL, "turn", "step", status.alias("status"), "errors", message.alias("message"))
