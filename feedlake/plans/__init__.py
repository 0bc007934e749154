"""Jobs: each takes a session and the folder of input tables and returns a DataFrame.

Jobs that the pipeline runs for their side effects (tables written, views
stored, messages published) perform them under the shared storage root and
return what they wrote, read back.
"""
