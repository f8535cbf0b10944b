-- The value of the leaf that every prepared row reaches in every stored tree. Nodes count from 1 here.
SELECT distributor_id, split_name, churned, tree_no,
       2 + if(features[split_feature[1] + 1] <= split_value[1], 0, 1) AS second,
       2 * second + if(features[split_feature[second] + 1] <= split_value[second], 0, 1) AS third,
       2 * third + if(features[split_feature[third] + 1] <= split_value[third], 0, 1) AS fourth,
       leaf_value[2 * fourth + if(features[split_feature[fourth] + 1] <= split_value[fourth], 0, 1) - 15] AS term
FROM feature_vectors, saved_trees
