"""Ready-made jobs and reports, each a function of a session and an input folder.

Those that load tables do so in a new warehouse under the session's checkpoint folder, and return
the stored rows. The ``*_sql`` modules state the results independently in DuckDB SQL, for the tests.
"""
