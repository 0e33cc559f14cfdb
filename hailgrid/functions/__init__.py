"""Column expressions that use Spark built-in functions to stay within whole-stage codegen.

The helpers accept column names or SQL expressions. Longer formulas are written as SQL strings,
which need a single Py4J call, whereas each Column operator needs several.
"""
