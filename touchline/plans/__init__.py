"""Jobs over the football tables: each public function takes a Spark
session and the folder holding the source tables and returns a DataFrame.
Jobs that store tables put them in a fresh folder under the cluster's
checkpoint directory."""
