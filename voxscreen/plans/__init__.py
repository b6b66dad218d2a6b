"""Jobs over the recording tables.  Each public function takes a session and
the folder holding the tables and returns a DataFrame."""
