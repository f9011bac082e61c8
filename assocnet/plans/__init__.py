"""Jobs over a store folder.

Each job takes a SparkSession, the store folder and its parameters, reads the
tables it needs with fixed schemas and returns the result as a lazy
DataFrame. Jobs that also write (imports, exports, maintenance) write into
new folders only.
"""
