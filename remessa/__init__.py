"""remessa: Spark jobs for loading, reporting on and checking insurance movement extracts.

The package is a set of ``DataFrame -> DataFrame`` functions (``operators``,
``functions``), readers and writers at the edges (``sources``), runnable jobs that
read the input tables from a folder (``plans``) and continuous versions of the
main jobs (``streaming``).
"""

__all__ = ["schema"]
