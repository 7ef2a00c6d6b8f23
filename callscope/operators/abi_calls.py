"""Decode calls using the target contracts' ABIs from the block explorer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import abi
from callscope.functions.hextext import address_join_key, hex_digits
from callscope.functions.keccak import function_selector
from callscope.functions.replies import extract_json_string, parse_json_strict
from callscope.functions.sqltext import let, named_struct
from callscope.functions.words import extract_selector
from callscope.operators.columns import with_sql_columns
from callscope.operators.contracts import get_latest_lookups
from callscope.operators.joins import lookup_join
from callscope.session import stage

# Number of 64-bit words in the Bloom filter that tests whether a call may match a known function.
_BLOOM_WORDS = 1 << 20
_BLOOM_WORD_INDEX = f"pmod(xxhash64(target, selector), {_BLOOM_WORDS})"
_BLOOM_BIT_MASK = "shiftleft(1L, pmod(hash(target, selector), 64))"


def resolve_abi_functions(responses: DataFrame) -> DataFrame:
    """Resolve the function and its `abi_source` for each contract (`target`) and `selector`.

    A proxy's own functions take precedence over those of its implementation. Each ABI is parsed once,
    regardless of how many proxies share it.
    """
    entries = parse_json_strict(
        "abi", "array<struct<type: string, name: variant, inputs: string>>"
    )
    functions = f"""transform(filter(_entries, entry -> entry.type = 'function'),
                              entry -> {named_struct(name=extract_json_string("entry.name"), inputs="entry.inputs")})"""
    valid_functions = let(
        _entries=entries,
        result=f"if(forall(_entries, entry -> entry IS NOT NULL), {functions}, NULL)",
    )
    contracts = stage(get_latest_lookups(responses, f"{valid_functions} AS entries"))
    declared = stage(_explode_abi_functions(contracts))
    proxies = contracts.select("address", "implementation").dropna()
    inherited = lookup_join(
        proxies,
        declared.withColumnRenamed("address", "implementation"),
        "implementation",
        "inner",
    )
    candidates = with_sql_columns(declared, inherited="false").unionByName(
        with_sql_columns(inherited.drop("implementation"), inherited="true")
    )
    resolved = candidates.groupBy("address", "selector").agg(
        F.expr(
            "min(struct(inherited, place, function_name, signature, inputs, types)) AS first"
        )
    )
    return resolved.selectExpr(
        f"{address_join_key('address')} AS target",
        "selector",
        "if(first.inherited, 'implementation', 'own') AS abi_source",
        "first.function_name",
        "first.signature",
        "first.types",
        "from_json(first.inputs, 'array<struct<name: string>>').name AS names",
        f"if({abi.all_words('first.types')}, NULL, first.inputs) AS nested_inputs",
    )


def decode_abi_calls(calls_with_data: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each call with a `status` and, where known, its function and its `arguments` as JSON.

    `status` is 'decoded', 'bad_arguments', 'too_large' (valid, but the decoded text would not fit in a row),
    'unknown_function' (no ABI declares the selector), 'no_function' (fewer than four bytes of data)
    or 'damaged' (no readable data). Only calls with nested arguments are decoded in Python.
    """
    functions = stage(resolve_abi_functions(responses))
    matched = stage(
        lookup_join(
            _prune_undecodable_data(calls_with_data, functions),
            functions,
            ["target", "selector"],
        )
    )
    flat = with_sql_columns(
        matched.filter("nested_inputs IS NULL"), texts=abi.word_values("data", "types")
    )
    nested = matched.filter("nested_inputs IS NOT NULL").withColumn(
        "texts", abi.nested_values("data", "nested_inputs")
    )
    decoded = with_sql_columns(
        flat.union(nested), is_spelled="forall(texts, text -> text IS NOT NULL)"
    )
    argument = "struct(coalesce(nullif(get(names, i), ''), concat('arg', i)) AS name, types[i] AS type, text AS value)"
    return decoded.selectExpr(
        "wallet",
        "tx_hash",
        "call_number",
        "target",
        f"{hex_digits('selector')} AS selector",
        """CASE WHEN is_damaged THEN 'damaged'
                WHEN selector IS NULL THEN 'no_function'
                WHEN signature IS NULL THEN 'unknown_function'
                WHEN texts IS NULL THEN 'bad_arguments'
                WHEN is_spelled THEN 'decoded'
                ELSE 'too_large' END AS status""",
        "abi_source",
        "function_name",
        "signature",
        f"CASE WHEN is_spelled THEN to_json(transform(texts, (text, i) -> {argument})) END AS arguments",
    )


def _prune_undecodable_data(calls: DataFrame, functions: DataFrame) -> DataFrame:
    """Add `selector` and set `data` to null where a Bloom filter rules out a matching function.

    This keeps undecodable data out of the shuffle when `functions` is too large to broadcast. The Bloom
    filter is always small enough to broadcast.
    """
    bloom_filter = functions.groupBy(F.expr(f"{_BLOOM_WORD_INDEX} AS lane")).agg(
        F.expr(f"bit_or({_BLOOM_BIT_MASK}) AS bits")
    )
    joined = with_sql_columns(
        with_sql_columns(calls, selector=extract_selector("data")),
        lane=_BLOOM_WORD_INDEX,
    ).join(F.broadcast(bloom_filter), "lane", "left")
    return joined.selectExpr(
        "wallet",
        "tx_hash",
        "call_number",
        "target",
        "selector",
        "data IS NULL AS is_damaged",
        f"CASE WHEN bits & {_BLOOM_BIT_MASK} <> 0 THEN data END AS data",
    )


def _explode_abi_functions(contracts: DataFrame) -> DataFrame:
    """Return one row per function in each contract's ABI, with a null `selector` for malformed entries."""
    return (
        contracts.selectExpr("address", "posexplode(entries) AS (place, entry)")
        .selectExpr(
            "address",
            "place",
            "entry.name AS function_name",
            "coalesce(entry.inputs, '[]') AS inputs",
        )
        .withColumn("types", abi.canonical_types("inputs"))
        .withColumn(
            "signature",
            F.expr("concat(function_name, '(', array_join(types, ','), ')')"),
        )
        .withColumn("selector", function_selector("signature"))
    )
