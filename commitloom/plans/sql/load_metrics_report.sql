{{load_report}}
