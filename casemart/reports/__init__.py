"""Reports on complaints, their workflow progress, officers and news."""
