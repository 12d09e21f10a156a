"""Reports over the cleaned flight table: the five questions, rankings, trends and estimates."""
