SELECT * EXCLUDE (split) FROM (${split_analysis_sets}) WHERE split = 'train'
