"""Predefined queries and jobs over a folder of tables.

Every public function takes a SparkSession and that folder, and returns a DataFrame. Functions that
write also accept an ``output`` folder, which defaults to a new one in the shared workspace.
Functions that trace rivers accept the folder of a stored ``network``, and otherwise build the part
they need. Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL for the tests.
"""
